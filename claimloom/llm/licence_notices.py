"""Reference notices for detecting licence families, and hard negatives that resemble them."""

from __future__ import annotations

from typing import NamedTuple


class Notice(NamedTuple):
    family: str
    text: str


ALL_RIGHTS_RESERVED = "all-rights-reserved"

# Common phrases that declare a licence in prose.
PHRASE_TEMPLATES = (
    "Licensed under {}",
    "Released under {}",
    "Available under {}",
    "Distributed under the terms of {}",
    "This work is licensed under {}",
)

# Common file header tags that declare a licence, alone or as one of several alternatives.
TAG_TEMPLATES = (
    "SPDX-License-Identifier: {}",
    "SPDX-License-Identifier: ... OR {}",
    "License: {}",
)

# Licence names by family.
LICENCE_NAMES = {
    "MIT": ["the MIT License", "the Expat License"],
    "Apache": ["the Apache License, Version 2.0", "the Apache License", "Apache 2.0"],
    "BSD": ["the BSD License", "the BSD 3-Clause License", "a BSD-style license"],
    "ISC": ["the ISC License"],
    "GPL": [
        "the GNU General Public License",
        "the GNU GPL",
        "the GPL",
        "GPLv2",
        "GPLv3",
    ],
    "LGPL": [
        "the GNU Lesser General Public License",
        "the GNU LGPL",
        "the LGPL",
        "LGPLv3",
    ],
    "AGPL": [
        "the GNU Affero General Public License",
        "the GNU AGPL",
        "the AGPL",
        "AGPLv3",
    ],
    "MPL": ["the Mozilla Public License", "the MPL 2.0"],
    "EPL": ["the Eclipse Public License", "the EPL 2.0"],
    "CC-BY": [
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ],
    "CC-BY-SA": [
        "CC BY-SA 4.0",
        "CC BY-SA",
        "a Creative Commons Attribution-ShareAlike License",
    ],
    "CC-BY-NC": [
        "CC BY-NC 4.0",
        "CC BY-NC",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ],
    "CC-BY-ND": [
        "CC BY-ND 4.0",
        "CC BY-ND",
        "a Creative Commons Attribution-NoDerivatives License",
    ],
    "public-domain": ["CC0 1.0", "CC0", "the Unlicense"],
}

# SPDX identifiers by family. Families not listed here use the family name.
SPDX_IDENTIFIERS = {
    "Apache": ["Apache-2.0"],
    "BSD": ["BSD-2-Clause", "BSD-3-Clause"],
    "CC-BY": ["CC-BY-4.0"],
    "public-domain": ["CC0-1.0", "Unlicense"],
}

# Sentences from the licence texts and their standard headers.
NOTICE_SENTENCES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files"
    ],
    "Apache": [
        "Licensed to the Apache Software Foundation under one or more contributor license "
        "agreements",
        "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
        "except in compliance with the License",
    ],
    "BSD": [
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
        "Use of this source code is governed by a BSD-style license",
    ],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted"
    ],
    **{
        family: [
            "This program is free software: you can redistribute it and/or modify it under the "
            f"terms of {LICENCE_NAMES[family][0]} as published by the Free Software Foundation"
        ]
        for family in ("GPL", "LGPL", "AGPL")
    },
    "MPL": [
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0"
    ],
    "EPL": [
        "This program and the accompanying materials are made available under the terms of the "
        "Eclipse Public License"
    ],
    "public-domain": [
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ],
    ALL_RIGHTS_RESERVED: [
        "All rights reserved",
        "Unauthorized copying of this file, via any medium, is strictly prohibited",
        "No part of this publication may be reproduced without the prior written permission",
    ],
}

NOTICES = (
    *(
        Notice(family, template.format(name))
        for family, names in LICENCE_NAMES.items()
        for name in names
        for template in PHRASE_TEMPLATES
    ),
    *(
        Notice(family, template.format(identifier))
        for family in LICENCE_NAMES
        for identifier in SPDX_IDENTIFIERS.get(family, [family])
        for template in TAG_TEMPLATES
    ),
    *(
        Notice(family, text)
        for family, texts in NOTICE_SENTENCES.items()
        for text in texts
    ),
)

# Examples of the unknown class: other licences, and licence vocabulary in unrelated contexts.
HARD_NEGATIVES = (
    *(
        template.format(name)
        for template in PHRASE_TEMPLATES
        for name in (
            "the Acme License",
            "the Acme Public License, Version 2.0",
            "a contract",
        )
    ),
    "She studied at MIT and holds a license to practise.",
    "The Apache server, version 2.0, was released under pressure.",
    "The general public may use the commons free of charge.",
    "GNU and BSD tools are available in source and binary form.",
    "All seats are reserved, and all have the same rights.",
    "The public has a right to know who owns this domain.",
    "Send a copy with CC to the editor by 4.",
    "The eclipse was a work of creative attribution.",
)
