"""Licence notices in texts, found by a trained paragraph classifier.

Paragraphs (lines) are read as sparse counts of words and word pairs. A logistic
regression tells licence families from all other text. It is trained on the notices
below, in full and with words lost or added, against paragraphs of the corpus itself.
Its scores are calibrated on paragraphs held out from training, so that the class of
other text gets what no family claims with confidence. A notice only counts if a notice
of its family shares enough of its word pairs, and no other family's shares more. A notice may be wrapped: neighbouring lines
without an empty line between them are also read together.
"""

from __future__ import annotations

from typing import NamedTuple

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from farebox.llm.words import Words, run_hashes, slices, word_hashes, words

#: Usual notices of each licence family.
NOTICES = {
    "AGPL": ("This work is licensed under the GNU Affero General Public License, version 3.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public License as published by the Free Software Foundation.",
             "SPDX-License-Identifier: AGPL-3.0-or-later"),
    "Apache-2.0": ("Licensed under the Apache License, Version 2.0.",
                   "Licensed under the Apache License, Version 2.0 (the \"License\"); you may not use this file except in compliance with the License.",
                   "SPDX-License-Identifier: Apache-2.0"),
    "BSD": ("Released under the BSD License.", "Licensed under the 3-Clause BSD License.",
            "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:",
            "SPDX-License-Identifier: BSD-3-Clause"),
    "CC-BY": ("Licensed under CC BY 4.0.", "This work is licensed under a Creative Commons Attribution 4.0 International License."),
    "CC-BY-NC": ("Licensed under CC BY-NC 4.0.", "This work is licensed under a Creative Commons Attribution-NonCommercial 4.0 International License."),
    "CC-BY-SA": ("Licensed under CC BY-SA 4.0.", "This work is licensed under a Creative Commons Attribution-ShareAlike 4.0 International License."),
    "GPL": ("This work is licensed under the GNU General Public License, version 3.",
            "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License as published by the Free Software Foundation.",
            "SPDX-License-Identifier: GPL-3.0-or-later"),
    "LGPL": ("This work is licensed under the GNU Lesser General Public License, version 3.",
             "This library is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
             "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Lesser General Public License as published by the Free Software Foundation.",
             "SPDX-License-Identifier: LGPL-3.0-or-later"),
    "MIT": ("Released under the MIT License.", "Licensed under the MIT License.",
            "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files.",
            "SPDX-License-Identifier: MIT"),
    "MPL-2.0": ("This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.", "SPDX-License-Identifier: MPL-2.0"),
}

_FAMILIES = (*sorted(NOTICES), "other")
_BUCKETS = 1 << 16


class Model(NamedTuple):
    """Weights by bucket and family, and the temperature that calibrates the scores."""

    weights: np.ndarray
    bias: np.ndarray
    temperature: float

    def probabilities(self, sums: np.ndarray) -> np.ndarray:
        scores = (sums + self.bias) / self.temperature
        scores = np.exp(scores - scores.max(axis=1, keepdims=True))
        return scores / scores.sum(axis=1, keepdims=True)


def _paragraphs(w: Words) -> np.ndarray:
    """The first word of every line that has words."""
    lines = np.flatnonzero(w.data == 10)
    line = np.searchsorted(lines, w.start)
    starts = np.ones(len(w.start), bool)
    starts[1:] = line[1:] != line[:-1]
    starts[w.first[w.first < len(starts)]] = True
    return np.flatnonzero(starts)


def _joined(w: Words, starts: np.ndarray) -> np.ndarray:
    """For every paragraph, whether it follows the one before it in the same text without an empty line."""
    line = np.searchsorted(np.flatnonzero(w.data == 10), w.start)
    out = np.zeros(len(starts), bool)
    out[1:] = line[starts[1:]] - line[starts[1:] - 1] == 1
    return out & ~np.isin(starts, w.first)


def _features(hashes: np.ndarray, starts: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Buckets of words and of word pairs; the pair that would leave a paragraph repeats its last word."""
    pairs = np.append(run_hashes(hashes, 2), hashes[-1:])
    last = np.append(starts[1:], len(hashes)) - 1
    pairs[last] = hashes[last]
    return (hashes >> np.uint64(44)).astype(np.int64) % _BUCKETS, (pairs >> np.uint64(44)).astype(np.int64) % _BUCKETS


def _notices(rng: np.random.Generator, others: list[str], copies: int) -> tuple[list[str], list[int]]:
    texts, labels = [], []
    for label, family in enumerate(_FAMILIES[:-1]):
        for notice in NOTICES[family]:
            parts = notice.split()
            for k in range(copies):
                kept = [p for p in parts if k == 0 or rng.random() > 0.1]
                extra = others[int(rng.integers(len(others)))].split()[: int(rng.integers(0, 6))] if others and k % 2 else []
                texts.append(" ".join([*extra, *kept] if k % 4 == 1 else [*kept, *extra]))
                labels.append(label)
    return texts, labels


def train(others: list[str], copies: int = 40, steps: int = 150, seed: int = 3) -> Model:
    """Fits the classifier against ``others``, paragraphs taken from the corpus. Those
    that mention a licence are left out, since their family is not known."""
    rng = np.random.default_rng(seed)
    others = [o for o in others if o.strip() and "licen" not in o.lower()]
    texts, labels = _notices(rng, others, copies)
    texts, labels = [*texts, *others], np.array([*labels, *[len(_FAMILIES) - 1] * len(others)])
    w = words(pa.array([t.replace("\n", " ") for t in texts]))
    hashes, starts = word_hashes(w, lower=True), w.first[:-1]
    features = np.stack(_features(hashes, starts), axis=1)
    sizes = np.diff(w.first)
    owner = np.repeat(np.arange(len(texts)), sizes)
    held = rng.random(len(texts)) < 0.2
    target = np.eye(len(_FAMILIES))[labels]
    share = np.where(held, 0.0, 1 / np.bincount(labels, minlength=len(_FAMILIES))[labels].clip(1))[:, None]
    model = Model(np.zeros((_BUCKETS, len(_FAMILIES)), np.float32), np.zeros(len(_FAMILIES), np.float32), 1.0)
    used, place = np.unique(features, return_inverse=True)
    place = place.reshape(features.shape)
    weights, squares = np.zeros((len(used), len(_FAMILIES))), np.full((len(used), len(_FAMILIES)), 1e-8)
    scale = 1 / np.sqrt(np.maximum(sizes, 1))[:, None]
    for _ in range(steps):
        sums = np.add.reduceat(weights[place].sum(1), starts, axis=0) * scale
        error = (model.probabilities(sums) - target) * share * scale
        slope = np.stack([np.bincount(place.ravel(), np.repeat(error[owner, c], 2), len(used)) for c in range(len(_FAMILIES))], axis=1)
        squares += slope**2
        weights -= 0.3 * slope / np.sqrt(squares)
    model.weights[used] = weights
    sums = (np.add.reduceat(weights[place].sum(1), starts, axis=0) * scale)[held]
    loss = {t: -np.log(model._replace(temperature=t).probabilities(sums)[np.arange(held.sum()), labels[held]] + 1e-12).mean()
            for t in (0.25, 0.5, 0.75, 1.0, 1.5, 2.0, 3.0)}
    return model._replace(temperature=min(loss, key=loss.get))


def _agreement(paragraph: set[int], notices: list[set[int]]) -> float:
    """The largest part of a notice's word pairs that a paragraph has."""
    return max((len(paragraph & n) / len(n) for n in notices if n), default=0.0)


def find_licences(docs: DataFrame, key: str = "doc_id", text: str = "text", least: float = 0.5,
                  agreement: float = 0.6, sample: int = 5_000, sample_chars: int = 2_000) -> DataFrame:
    """``(key, paragraph, licence, probability, agreement)`` for every licence notice.

    ``paragraph`` counts the lines with words from 0; a notice over several lines has the
    number of its first. Training takes the first ``sample_chars`` characters of the first line
    of ``sample`` texts at most; every line of every text is then classified as a whole. Null and empty
    texts have no notices; repeated rows repeat theirs."""
    # the lines with the smallest hashes train the model; a share of all hashes that holds
    # them with certainty but for chance is chosen first, so that tasks send few lines each
    share = 2**32 * min(1.0, 4 * sample / max(docs.count(), 1))
    lines = docs.select(F.substring_index(text, "\n", 1).substr(1, sample_chars).alias("line"), F.xxhash64(key).alias("_at"))
    ranked = lines.filter(F.col("line").isNotNull() & (F.pmod("_at", F.lit(2**32)) < int(share)))
    model = train([r.line for r in ranked.orderBy("_at", "line").limit(sample).collect()])

    def pairs(hashes: np.ndarray) -> set[int]:
        return set(run_hashes(hashes, 2).tolist())

    templates, longest = {}, 0
    for family, notices in NOTICES.items():
        w = words(pa.array(notices))
        hashes = word_hashes(w, lower=True)
        longest = max(longest, 2 * int(np.diff(w.first).max()))
        templates[family] = [pairs(hashes[a:b]) for a, b in zip(w.first[:-1], w.first[1:])]
    kind = docs.schema[key].dataType.simpleString()

    def classify(batches):
        for batch in batches:
            found = []
            for a, b in slices(batch.column(1)):
                w = words(batch.column(1).slice(a, b - a))
                if not len(w.start):
                    continue
                hashes, starts = word_hashes(w, lower=True), _paragraphs(w)
                ends = np.append(starts[1:], len(hashes))
                owner = np.searchsorted(w.first, starts, side="right") - 1
                number = np.arange(len(starts)) - np.searchsorted(starts, w.first[owner])
                single, double = _features(hashes, starts)
                sums = np.add.reduceat(model.weights[single] + model.weights[double], starts, axis=0)
                # What a line's sum changes by if the next line follows it: its last word then has a pair.
                after = model.weights[_features(hashes, np.zeros(1, np.int64))[1][ends - 1]] - model.weights[double[ends - 1]]
                follows = _joined(w, starts)
                taken = np.zeros(len(starts), bool)
                k, total, several = np.arange(len(starts)), sums, []
                for more in range(len(starts)):
                    chance = model.probabilities(total / np.sqrt(ends[k + more] - starts[k])[:, None])
                    best = chance[:, :-1].argmax(axis=1)
                    for at in np.flatnonzero(chance[np.arange(len(best)), best] >= least):
                        i, family = int(k[at]), _FAMILIES[best[at]]
                        if more and taken[i : i + more + 1].any():
                            continue
                        own = pairs(hashes[starts[i] : ends[i + more]])
                        shared = _agreement(own, templates[family])
                        if shared >= max(agreement, *(_agreement(own, t) for t in templates.values())):
                            several.append((more > 0, -shared, more, i, family, float(chance[at, best[at]])))
                            taken[i] |= not more
                    last = k + more
                    good = last + 1 < len(starts)
                    good[good] = follows[last[good] + 1] & (ends[last[good] + 1] - starts[k[good]] <= longest)
                    k, total = k[good], total[good] + after[last[good]] + sums[last[good] + 1]
                    if not len(k):
                        break
                taken[:] = False
                for _, shared, more, i, family, probability in sorted(several):
                    if not taken[i : i + more + 1].any():
                        taken[i : i + more + 1] = True
                        found.append((a + int(owner[i]), int(number[i]), family, probability, -shared))
            if found:
                rows, *rest = zip(*found)
                yield pa.RecordBatch.from_arrays([batch.column(0).take(pa.array(rows)), *map(pa.array, rest)],
                                                 ["key", "paragraph", "licence", "probability", "agreement"])

    return (docs.select(key, text).mapInArrow(classify, f"key {kind}, paragraph long, licence string, probability double, agreement double")
            .withColumnRenamed("key", key))
