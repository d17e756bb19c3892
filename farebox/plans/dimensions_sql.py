"""The label dimensions restated as plain SQL (run by DuckDB
in the tests) over the stored ``transit_master`` table. The statements
restate each product's definition independently of the DataFrame code."""

from farebox.functions.text import NULL_TOKENS

_TOKENS = ", ".join("'" + t.replace("'", "''") + "'" for t in NULL_TOKENS)


def _loaded(col: str) -> str:
    """A text cell as loaded: null tokens become null."""
    return f"CASE WHEN {col} IN ({_TOKENS}) THEN NULL ELSE {col} END"


ORG_TYPES_SQL = f"""
SELECT CAST(row_number() OVER (ORDER BY org_type) AS SMALLINT) AS org_type_id, org_type
FROM (SELECT DISTINCT {_loaded('organization_type')} AS org_type FROM transit_master) t
WHERE org_type IS NOT NULL
"""

MODES_SQL = f"""
WITH g AS (SELECT {_loaded('mode_group')} AS mode_group FROM transit_master)
SELECT substring(mode_group, 1, 1) AS mode_id,
       min(mode_group) AS mode_name,
       CASE substring(mode_group, 1, 1)
            WHEN 'F' THEN ' includes only Ferryboat mode'
            WHEN 'R' THEN 'includes all modes that run along rails, as well as Aerial Tramway'
            WHEN 'B' THEN 'all surface transportation modes, including Demand Response mode'
       END AS mode_desc
FROM g
WHERE mode_group IS NOT NULL AND length(mode_group) >= 1
GROUP BY 1
"""

TYPES_OF_SERVICE_SQL = f"""
SELECT tos_id,
       CASE WHEN tos_id LIKE '%DO' THEN 'Directly Operated (DO)'
            WHEN tos_id LIKE '%PT' THEN 'Purchased Transportation — General (PT)'
            WHEN tos_id LIKE '%TX' THEN 'Purchased Transportation – Taxi (TX)'
            WHEN tos_id LIKE '%TN' THEN 'Purchased Transportation — Transportation Network Company (TN)'
       END AS tos_name
FROM (SELECT DISTINCT {_loaded('tos')} AS tos_id FROM transit_master) t
WHERE tos_id IS NOT NULL
"""
