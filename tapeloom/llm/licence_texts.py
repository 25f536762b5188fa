"""Labelled training texts for the licence classifier: standard notices and common names of public licences."""

UNKNOWN = "unknown"

# SPDX identifiers by licence family.
_SPDX_IDENTIFIERS = {
    "AGPL": ("AGPL-3.0-only", "AGPL-3.0-or-later"),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "CC-BY": ("CC-BY-3.0", "CC-BY-4.0"),
    "CC-BY-NC": ("CC-BY-NC-4.0", "CC-BY-NC-ND-4.0", "CC-BY-NC-SA-4.0"),
    "CC-BY-ND": ("CC-BY-ND-3.0", "CC-BY-ND-4.0"),
    "CC-BY-SA": ("CC-BY-SA-3.0", "CC-BY-SA-4.0"),
    "GPL": ("GPL-2.0-only", "GPL-3.0-only", "GPL-3.0-or-later"),
    "ISC": ("ISC",),
    "LGPL": ("LGPL-2.1-only", "LGPL-3.0-or-later"),
    "MIT": ("MIT",),
    "MPL": ("MPL-2.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Names used for each licence family in prose.
_LICENCE_NAMES = {
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "the AGPLv3"),
    "Apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ),
    "BSD": ("the BSD License", "the BSD 3-Clause License", "a BSD-style license"),
    "CC-BY": (
        "a Creative Commons Attribution 4.0 International License",
        "the Creative Commons Attribution License",
    ),
    "CC-BY-NC": (
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "the Creative Commons Attribution-NonCommercial-ShareAlike License",
    ),
    "CC-BY-ND": (
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
        "the Creative Commons Attribution-NoDerivs License",
    ),
    "CC-BY-SA": (
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
        "the Creative Commons Attribution-ShareAlike License",
    ),
    "GPL": ("the GNU General Public License", "the GNU GPL", "the GPLv2", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Library General Public License",
        "the GNU LGPL",
    ),
    "MIT": ("the MIT License", "an MIT-style license", "the Expat License"),
    "MPL": ("the Mozilla Public License", "the Mozilla Public License, v. 2.0"),
    "public-domain": (
        "the CC0 1.0 Universal Public Domain Dedication",
        "the Unlicense",
    ),
    UNKNOWN: (
        "the Artistic License",
        "the Boost Software License, Version 1.0",
        "the Eclipse Public License 2.0",
        "the GNU Free Documentation License",
        "the Open Government Licence",
        "a separate agreement",
        "the laws of this state",
    ),
}

# Templates for sentences that grant a licence and for sentences that only mention one.
_GRANT_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "Available under {}.",
    "Published under the terms of {}.",
    "This work is licensed under {}.",
    "Use of this source code is governed by {}.",
)
_MENTION_TEMPLATES = (
    "This work is not licensed under {}.",
    "The article explains the history of {} and its critics.",
)

# Excerpts from the licence texts and their standard headers.
_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} License as "
    "published by the Free Software Foundation"
)
_NOTICES = (
    ("AGPL", _GNU_HEADER.format("Affero General Public")),
    (
        "Apache",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    (
        "Apache",
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ),
    (
        "BSD",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met:",
    ),
    ("GPL", _GNU_HEADER.format("General Public")),
    (
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    ("LGPL", _GNU_HEADER.format("Lesser General Public")),
    (
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ),
    (
        "MPL",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    ("proprietary", "All rights reserved."),
    ("proprietary", "Copyright (c) the authors. All rights reserved."),
    (
        "proprietary",
        "All rights reserved. No part of this publication may be reproduced without written permission.",
    ),
    (
        "proprietary",
        "Unauthorized copying of this file is strictly prohibited. Proprietary and confidential.",
    ),
    (
        "public-domain",
        "This is free and unencumbered software released into the public domain.",
    ),
    ("public-domain", "This work is in the public domain."),
    ("public-domain", "This work has been dedicated to the public domain."),
)

# Hard negatives: ordinary sentences that share vocabulary with licence notices.
_NEGATIVE_EXAMPLES = (
    "All seats are reserved for the general public.",
    "You need a license to drive, and permission to park is granted free of charge.",
    "The rights of all people are subject to the following conditions.",
    "Researchers at MIT released a new version of their software.",
    "The Apache web server is available for GNU and BSD systems.",
    "The House of Commons published a creative report on public terms of office.",
)


def build_labelled_texts() -> list[tuple[str, str]]:
    """Return ``(family, text)`` training pairs. Texts of a known family also serve as its matching templates."""
    labelled_names = [
        (family, name)
        for names_by_family in (_LICENCE_NAMES, _SPDX_IDENTIFIERS)
        for family, names in names_by_family.items()
        for name in names
    ]
    return [
        *_NOTICES,
        *(
            (family, grant.format(name))
            for family, name in labelled_names
            for grant in _GRANT_TEMPLATES
        ),
        *(
            (family, f"SPDX-License-Identifier: {name}")
            for family, identifiers in _SPDX_IDENTIFIERS.items()
            for name in identifiers
        ),
        *(
            (UNKNOWN, mention.format(name))
            for _, name in labelled_names
            for mention in _MENTION_TEMPLATES
        ),
        *((UNKNOWN, sentence) for sentence in _NEGATIVE_EXAMPLES),
    ]
