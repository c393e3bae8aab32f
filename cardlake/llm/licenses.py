"""Find license notices in documents by MinHash over overlapping text windows.

For each notice length there are windows a little longer than the notice, so close
together that one of them holds any occurrence whole.  Window and notice then have at
least 0.4 of their shingles in common.  With 32 one-row bands the chance to miss it is
below 0.6 ** 32, or one in ten million.  Exact shingle containment confirms a match.
Where several licenses match the same words, the one that explains most of them counts.
"""

from __future__ import annotations

from collections import defaultdict
from collections.abc import Iterator
from importlib.resources import files

import numpy as np
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from cardlake.llm.arrow import map_rows
from cardlake.llm.leakage import words_of
from cardlake.llm.shingles import hash_family, shingle_hashes

SHINGLE_WORDS = 5
CONTAINED = 0.8
BANDS = 32
# Public license notices, by SPDX identifier.
NOTICES = {
    "Apache-2.0": "Licensed under the Apache License, Version 2.0",
    "MIT": "Released under the MIT License",
    "MIT-grant": "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
    "GPL-3.0": "This work is licensed under the GNU General Public License, version 3",
    "GPL-grant": "This program is free software: you can redistribute it and/or modify it under the terms of "
                 "the GNU General Public License",
    "CC-BY-NC-4.0": "Licensed under CC BY-NC 4.0",
    "BSD": "Redistribution and use in source and binary forms, with or without modification, are permitted",
}


# Names that notices give to licenses.  The identifier itself is always one more name.
# Identifiers without a version, as GPL, stand for notices that state none.
NAMES = {
    "Apache": ["Apache License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License", "Apache License v2.0",
                   "Apache Software License 2.0"],
    "Apache-1.1": ["Apache License, Version 1.1", "Apache Software License, Version 1.1"],
    "MIT": ["MIT License", "Expat License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "ISC": ["ISC License"],
    "Zlib": ["zlib License"],
    "BSL-1.0": ["Boost Software License"],
    "Unlicense": [],
    "0BSD": ["Zero-Clause BSD License", "0BSD License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License", "Modified BSD License"],
    "BSD": ["BSD License", "BSD-style License"],
    "Artistic-2.0": ["Artistic License 2.0", "Artistic License, Version 2.0"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero", "Creative Commons CC0"],
}
VERSIONED = {
    "GPL": ("GNU General Public License", ["1.0", "2.0", "3.0"]),
    "LGPL": ("GNU Lesser General Public License", ["2.1", "3.0"]),
    "AGPL": ("GNU Affero General Public License", ["3.0"]),
    "GFDL": ("GNU Free Documentation License", ["1.1", "1.2", "1.3"]),
    "MPL": ("Mozilla Public License", ["1.1", "2.0"]),
    "EPL": ("Eclipse Public License", ["1.0", "2.0"]),
    "EUPL": ("European Union Public Licence", ["1.1", "1.2"]),
    "CDDL": ("Common Development and Distribution License", ["1.0", "1.1"]),
}
CREATIVE_COMMONS = {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-ND": "Attribution-NoDerivatives",
                    "BY-NC": "Attribution-NonCommercial", "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
                    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}
BEFORE_NAMES = ["under", "under the", "under a", "under an", "the terms of the",
                "This work is licensed under the", "This work is licensed under a"]


def _license_names() -> Iterator[tuple[str, str]]:
    """Pairs of identifier and name."""
    for license_id, names in NAMES.items():
        yield from ((license_id, name) for name in names)
    for short, (name, versions) in VERSIONED.items():
        yield short, name
        for version in versions:
            for v in {version, version.removesuffix(".0")}:
                for link in ("", "version ", "v", "v. "):
                    yield f"{short}-{version}", f"{name} {link}{v}"
                yield from ((f"{short}-{version}", f"{short}{link}{v}") for link in ("v", " v", " version ", " "))
    for short, name in CREATIVE_COMMONS.items():
        yield f"CC-{short}", f"Creative Commons {name}"
        for version in ("1.0", "2.0", "2.5", "3.0", "4.0"):
            yield f"CC-{short}-{version}", f"CC {short} {version}"
            yield f"CC-{short}-{version}", f"Creative Commons {name} {version}"


def _wordings() -> Iterator[tuple[str, str]]:
    """Usual notices of every license."""
    named = list(_license_names())
    for license_id, name in named:
        yield from ((license_id, f"{before} {name}") for before in BEFORE_NAMES)
    for license_id in sorted({license_id for license_id, _ in named} | set(NAMES)):
        yield license_id, f"licensed under {license_id}"
        yield license_id, f"licensed under the {license_id}"
        yield license_id, f"SPDX-License-Identifier: {license_id}"
    for short in ("GPL", "LGPL", "AGPL"):
        name, versions = VERSIONED[short]
        for version in versions:
            yield f"{short}-{version}", (f"under the terms of the {name} as published by the Free Software Foundation, "
                                         f"either version {version.removesuffix('.0')} of the License")
    yield "GPL-3.0", "GNU GENERAL PUBLIC LICENSE Version 3, 29 June 2007"
    yield "AGPL-3.0", "GNU AFFERO GENERAL PUBLIC LICENSE Version 3, 19 November 2007"


def notices(spark: SparkSession) -> DataFrame:
    """The built-in notices and full texts as license_id and text; a license can have many."""
    texts = [(f.name.removesuffix(".txt"), f.read_text()) for f in files("cardlake.llm").joinpath("license_texts").iterdir()]
    found = dict.fromkeys([*NOTICES.items(), *_wordings(), *sorted(texts)])
    return spark.createDataFrame(list(found), "license_id string, text string")


def _within(values: np.ndarray, known: np.ndarray) -> np.ndarray:
    """Whether each value is among the sorted ``known`` ones."""
    return known[np.minimum(np.searchsorted(known, values), len(known) - 1)] == values


def find_licenses(docs: DataFrame, templates: DataFrame) -> DataFrame:
    """One row per document and license found: doc_id, license_id, containment, start_word.

    A license is found where a window holds 80 percent or more of the template's five-word
    shingles; the best window counts, the first one on ties.  A license gives no row where all
words it matches belong to others that match more, such as another version.  Words are runs of letters and
    digits, A-Z in lower case.  Null and empty texts hold nothing, and templates of under
    five words are one shingle, compared whole.  All templates are sent to the tasks: they
    are a reference list, not part of the corpus.
    """
    by_length: dict[tuple[int, int], list[tuple[str, np.ndarray]]] = defaultdict(list)
    for license_id, text in templates.select("license_id", F.col("text").cast("binary")).collect():
        words = words_of(text)
        if words:
            size = min(SHINGLE_WORDS, len(words))
            shingles = shingle_hashes(words, size)
            by_length[size, len(shingles)].append((license_id, np.unique(shingles)))

    def scan(rows: Iterator[tuple]) -> Iterator[tuple]:
        a, b = hash_family(BANDS)
        buckets = {key: [defaultdict(list) for _ in range(BANDS)] for key in by_length}
        for key, group in by_length.items():
            for number, (_, shingles) in enumerate(group):
                for band in range(BANDS):
                    buckets[key][band][int((shingles * a[band] + b[band]).min())].append(number)
        known = {key: np.array(sorted({value for band in bands for value in band}), dtype=np.uint64)
                 for key, bands in buckets.items()}
        of_key = {key: np.unique(np.concatenate([shingles for _, shingles in group]))
                  for key, group in by_length.items()}
        of_size = {size: np.unique(np.concatenate([v for key, v in of_key.items() if key[0] == size]))
                   for size in {size for size, _ in by_length}}
        a, b = a[:, None], b[:, None]
        for doc_id, text in rows:
            words = words_of(text)
            by_size = {size: shingle_hashes(words, size) for size in of_size if len(words) >= size}
            # Without a shingle in common no window can match.
            shared = {size: hashes[_within(hashes, of_size[size])] for size, hashes in by_size.items()}
            values = {size: by_size[size] * a + b for size, some in shared.items() if len(some)}
            matches: list[tuple[int, float, int, str, list[int]]] = []
            for key, group in by_length.items():
                if key[0] not in values or not _within(shared[key[0]], of_key[key]).any():
                    continue
                hashes = by_size[key[0]]
                stride = key[1] // 2 + 1
                blocks = -(-(key[1] + stride - 1) // stride)
                width = blocks * stride
                starts = np.arange(0, len(hashes), stride)
                parts = np.minimum.reduceat(values[key[0]], starts, axis=1)
                minima = parts.copy()
                for k in range(1, min(blocks, len(starts))):
                    minima[:, :-k] = np.minimum(minima[:, :-k], parts[:, k:])
                candidates = set()
                at_known = np.minimum(np.searchsorted(known[key], minima), len(known[key]) - 1)
                for band, at in np.argwhere(known[key][at_known] == minima).tolist():
                    candidates.update((at, number) for number in buckets[key][band].get(int(minima[band, at]), ()))
                for at, number in sorted(candidates):
                    license_id, shingles = group[number]
                    window = hashes[starts[at]:starts[at] + width]
                    share = float(np.isin(shingles, window).mean())
                    if share >= CONTAINED:
                        at_words = starts[at] + np.flatnonzero(_within(window, shingles))
                        held = np.unique(at_words[:, None] + np.arange(key[0])).tolist()
                        matches.append((-len(held), -share, int(starts[at]), license_id, held))
            best: dict[str, tuple[float, int]] = {}
            owners: dict[int, str] = {}
            for _, share, start, license_id, held in sorted(matches):
                if license_id in {owners.setdefault(word, license_id) for word in held}:
                    best[license_id] = min(best.get(license_id, (0.0, 0)), (share, start))
            for license_id, (share, start) in sorted(best.items()):
                yield doc_id, license_id, -share, start

    return map_rows(docs.select(F.col("doc_id").cast("long"), F.col("text").cast("binary")), scan,
                    "doc_id long, license_id string, containment double, start_word long")
