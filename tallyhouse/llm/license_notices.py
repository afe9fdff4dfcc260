"""Notice templates and hard negatives for licence detection."""

# Phrases that precede the licence name in a short notice.
NOTICE_PREFIXES = (
    "Licensed under",
    "Released under",
    "Distributed under the terms of",
    "This work is licensed under",
    "This project is available under",
)

# Common licence names by family, as they appear after a notice prefix.
_LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT Licence", "the Expat License"),
    "BSD": (
        "the BSD License",
        "the BSD 2-Clause License",
        "the BSD 3-Clause License",
        "a BSD-style license",
    ),
    "ISC": ("the ISC License",),
    "Apache": (
        "the Apache License",
        "the Apache License, Version 2.0",
        "the Apache 2.0 license",
    ),
    "MPL": (
        "the Mozilla Public License",
        "the Mozilla Public License, version 2.0",
        "the MPL 2.0",
    ),
    "GPL": (
        "the GNU General Public License",
        "the GNU General Public License, version 2",
        "the GNU General Public License, version 3",
        "the GNU GPL",
        "the GPLv2",
        "the GPLv3",
    ),
    "LGPL": (
        "the GNU Lesser General Public License",
        "the GNU Lesser General Public License, version 3",
        "the LGPL",
    ),
    "AGPL": (
        "the GNU Affero General Public License",
        "the GNU Affero General Public License, version 3",
        "the AGPL",
    ),
    "GFDL": ("the GNU Free Documentation License", "the GFDL"),
    "CC-BY": (
        "CC BY 3.0",
        "CC BY 4.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial 4.0 International License",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": ("CC0", "CC0 1.0 Universal", "the Unlicense"),
}

# SPDX identifiers by family.
_SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "ISC": ("ISC",),
    "Apache": ("Apache-2.0",),
    "MPL": ("MPL-2.0",),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Standard licence boilerplate and common proprietary notices.
_PARAGRAPHS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction.',
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met.",
    ),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License.",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    **{
        family: (
            f"This {work_type} is free software: you can redistribute it and/or modify it under the terms of the GNU "
            f"{name} Public License as published by the Free Software Foundation.",
        )
        for family, work_type, name in (
            ("GPL", "program", "General"),
            ("LGPL", "library", "Lesser General"),
            ("AGPL", "program", "Affero General"),
        )
    },
    "GFDL": (
        "Permission is granted to copy, distribute and/or modify this document under the terms of the GNU Free "
        "Documentation License.",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain.",
        "This work has been dedicated to the public domain.",
    ),
    "proprietary": (
        "All rights reserved.",
        "Unauthorized copying of this file, via any medium, is strictly prohibited.",
        "No part of this publication may be reproduced without the prior written permission of the publisher.",
    ),
}

# All notice templates by licence family.
TEMPLATES = {
    family: (
        *(
            f"{prefix} {name}."
            for name in _LICENSE_NAMES.get(family, ())
            for prefix in NOTICE_PREFIXES
        ),
        *(
            f"SPDX-License-Identifier: {identifier}"
            for identifier in _SPDX_IDENTIFIERS.get(family, ())
        ),
        *_PARAGRAPHS.get(family, ()),
    )
    for family in {**_LICENSE_NAMES, **_PARAGRAPHS}
}

# Sentences that share words with the templates but declare none of their licences.
HARD_NEGATIVES = (
    *(
        f"{prefix} {name}."
        for name in (
            "the Eclipse Public License, version 2.0",
            "the zlib License",
            "a commercial license",
            "pressure",
        )
        for prefix in NOTICE_PREFIXES
    ),
    "SPDX-License-Identifier: Zlib",
    "She studied at MIT and holds a license to teach.",
    "The Apache web server, version 2.0, was released in spring.",
    "The GNU project and the BSD systems are free software.",
    "Mozilla has released version 3 of its browser to the general public.",
    "He was released under supervision and lost his driving license.",
    "All seats are reserved, and all human rights are protected.",
    "The engine grew from 400 cc by 4.0 percent.",
    "The House of Commons debated creative work and its attribution.",
    "Permission to use the building is granted without a fee, provided that the conditions are met.",
    "This file is a copy of the source code and its documentation.",
    "The domain is available to the public under these terms.",
)
