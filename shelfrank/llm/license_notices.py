"""License notice templates and synthetic labelled paragraphs for bootstrapping a classifier."""

import random

from pyspark.sql import DataFrame, SparkSession

from shelfrank.llm.layout import create_local_dataframe

UNKNOWN = "unknown"

# Common names and aliases for each license family.
LICENSE_NAMES = {
    "agpl": ["GNU Affero General Public License", "GNU AGPL", "AGPL-3.0", "AGPLv3"],
    "apache": ["Apache License", "Apache Software License", "Apache-2.0"],
    "bsd": ["BSD License", "BSD-style license", "BSD 3-Clause", "BSD 2-Clause"],
    "cc-by": ["CC BY", "Creative Commons Attribution"],
    "cc-by-nc": [
        "CC BY-NC",
        "CC BY-NC-SA",
        "CC BY-NC-ND",
        "Creative Commons Attribution-NonCommercial",
    ],
    "cc-by-nd": ["CC BY-ND", "Creative Commons Attribution-NoDerivatives"],
    "cc-by-sa": ["CC BY-SA", "Creative Commons Attribution-ShareAlike"],
    "epl": ["Eclipse Public License", "EPL-2.0"],
    "gfdl": ["GNU Free Documentation License", "GFDL"],
    "gpl": [
        "GNU General Public License",
        "GNU GPL",
        "GPL-2.0",
        "GPL-3.0",
        "GPLv2",
        "GPLv3",
    ],
    "isc": ["ISC License"],
    "lgpl": [
        "GNU Lesser General Public License",
        "GNU Library General Public License",
        "LGPL-2.1",
        "LGPL-3.0",
    ],
    "mit": ["MIT License", "MIT licence", "Expat License"],
    "mpl": ["Mozilla Public License", "MPL-2.0"],
    "public-domain": ["CC0", "Unlicense", "Public Domain Dedication"],
}
# Boilerplate phrases that identify each family, taken from the published license texts.
LICENSE_PHRASES = {
    "apache": ["You may not use this file except in compliance with the License"],
    "bsd": [
        "Redistribution and use in source and binary forms, with or without modification, are permitted",
        "Redistributions of source code must retain the above copyright notice, this list of conditions",
    ],
    "isc": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee",
        "SPDX-License-Identifier: ISC",
    ],
    "mit": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software",
        "This permission notice shall be included in all copies or substantial portions of the Software",
        "SPDX-License-Identifier: MIT",
    ],
    "mpl": ["If a copy of the MPL was not distributed with this file"],
    "proprietary": [
        "All rights reserved",
        "Proprietary and confidential",
        "No part of this publication may be reproduced",
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
}
TEMPLATES = {
    family: LICENSE_NAMES.get(family, []) + LICENSE_PHRASES.get(family, [])
    for family in sorted(LICENSE_NAMES | LICENSE_PHRASES)
}

_NOTICE_FORMATS = [
    "{}",
    "License: {}",
    "SPDX-License-Identifier: {}",
    "Licensed under {}.",
    "Released under {}.",
    "This work is licensed under {}.",
    "The text is available under {}; additional terms may apply.",
    "Distributed under {}. See the accompanying file for details.",
    "Use of this source code is governed by {} that can be found in the LICENSE file.",
    "This Source Code Form is subject to the terms of {}.",
    "You should have received a copy of {} along with this program.",
    "This program is free software: you can redistribute it and/or modify it under the terms of {} as published by "
    "the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
]
_VERSIONS = [
    "",
    "",
    "",
    " 4.0",
    " 3.0",
    " v2",
    ", Version 2.0",
    ", version 3",
    " 4.0 International License",
]
_UNLISTED_NAMES = [
    "Example Public License",
    "vendor's own license",
    "Community Data Agreement",
    "site's general terms",
]
_NON_LICENSE_SENTENCES = [
    "Copyright (c) 2020 The Authors.",
    "Thanks to everyone who sent in corrections.",
    "She studied at MIT before moving to the coast.",
    "Wir fahren mit dem Zug und mit der Bahn.",
    "The Apache web server listens on port 80.",
    "You need a license to drive on a public road.",
    "The gnu is a large antelope, as the general public knows.",
    "All seats are reserved, and the rights of passengers are listed by the door.",
    "Mozilla released version 2.0 of the browser.",
    "Send it by Friday and cc the creative team.",
    "The software is free of charge for any person in this program.",
    "The report was released under pressure from the commons.",
    "A BSD system keeps source and binary files apart.",
    "The domain is part of a public network.",
]
_COMMON_WORDS = "the of and to a in is that it for as with was on be by at this from or are not all any no may".split()


def generate_training_paragraphs(
    spark: SparkSession, per_family: int = 100, seed: int = 0
) -> DataFrame:
    """Generate ``text, family`` rows: notices with varied wording and context, and other text labelled ``unknown``."""
    rng = random.Random(seed)
    families = [*TEMPLATES, *[UNKNOWN] * 5] * per_family
    return create_local_dataframe(
        spark,
        [(_generate_paragraph(family, rng), family) for family in families],
        "text string, family string",
    )


def _generate_paragraph(family: str, rng: random.Random) -> str:
    if family == UNKNOWN:
        notice = (
            _generate_notice(rng.choice(_UNLISTED_NAMES), rng)
            if rng.random() < 0.3
            else _generate_non_license_text(rng)
        )
    else:
        template = rng.choice(TEMPLATES[family])
        notice = (
            _generate_notice(template, rng)
            if template in LICENSE_NAMES.get(family, [])
            else f"{template}."
        )
    prefix, suffix = (
        _generate_non_license_text(rng) if rng.random() < 0.2 else "" for _ in range(2)
    )
    return f"{prefix} {notice} {suffix}".strip()


def _generate_notice(name: str, rng: random.Random) -> str:
    return rng.choice(_NOTICE_FORMATS).format(
        rng.choice(["", "the ", "the ", "a "]) + name + rng.choice(_VERSIONS)
    )


def _generate_non_license_text(rng: random.Random) -> str:
    random_words = " ".join(rng.choices(_COMMON_WORDS, k=rng.choice([0, 2, 10, 40])))
    return rng.choice(_NON_LICENSE_SENTENCES) if rng.random() < 0.6 else random_words
