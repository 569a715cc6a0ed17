"""Notice templates that the license scanner uses to identify each license family."""

# Common license names and aliases, by family.
LICENSE_NAMES = {
    "MIT": ("the MIT License", "the MIT Licence", "the Expat License"),
    "Apache": (
        "the Apache License, Version 2.0",
        "the Apache License 2.0",
        "Apache-2.0",
    ),
    "BSD": ("the BSD 3-Clause License", "the BSD 2-Clause License", "the BSD License"),
    "GPL": ("the GNU General Public License", "the GNU GPL", "GPLv2", "GPLv3"),
    "LGPL": ("the GNU Lesser General Public License", "the GNU LGPL", "LGPLv3"),
    "AGPL": ("the GNU Affero General Public License", "the GNU AGPL", "AGPLv3"),
    "MPL": ("the Mozilla Public License", "MPL 2.0"),
    "CC-BY": (
        "CC BY 4.0",
        "CC BY 3.0",
        "a Creative Commons Attribution 4.0 International License",
    ),
    "CC-BY-SA": (
        "CC BY-SA",
        "CC BY-SA 4.0",
        "a Creative Commons Attribution-ShareAlike",
    ),
    "CC-BY-ND": (
        "CC BY-ND",
        "CC BY-ND 4.0",
        "a Creative Commons Attribution-NoDerivatives",
    ),
    "CC-BY-NC": (
        "CC BY-NC",
        "CC BY-NC 4.0",
        "CC BY-NC-SA 4.0",
        "CC BY-NC-ND 4.0",
        "a Creative Commons Attribution-NonCommercial",
        "a Creative Commons Attribution-NonCommercial-ShareAlike 4.0 International License",
    ),
    "public-domain": ("CC0 1.0", "Creative Commons Zero", "the Unlicense"),
}

# License grant phrases, formatted with a license name.
GRANTS = (
    "Licensed under {}",
    "Released under {}",
    "Distributed under {}",
    "Available under {}",
    "Published under {}",
    "Provided under {}",
    "Covered by {}",
    "Governed by {}",
    "under the terms of {}",
)

# File header tag formats and the SPDX license identifiers used in them.
TAGS = ("SPDX-License-Identifier: {}", "License: {}")
SPDX_IDENTIFIERS = {
    "MIT": ("MIT",),
    "Apache": ("Apache-2.0",),
    "BSD": ("BSD-2-Clause", "BSD-3-Clause"),
    "GPL": ("GPL-2.0", "GPL-3.0"),
    "LGPL": ("LGPL-2.1", "LGPL-3.0"),
    "AGPL": ("AGPL-3.0",),
    "MPL": ("MPL-2.0",),
    "CC-BY": ("CC-BY-4.0",),
    "CC-BY-SA": ("CC-BY-SA-4.0",),
    "CC-BY-ND": ("CC-BY-ND-4.0",),
    "CC-BY-NC": ("CC-BY-NC-4.0",),
    "public-domain": ("CC0-1.0", "Unlicense"),
}

# Distinctive clauses from the license texts and their standard headers.
CLAUSES = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        "software and associated documentation files",
    ),
    "Apache": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file '
        "except in compliance with the License",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    **{
        family: (
            f"you can redistribute it and/or modify it under the terms of {LICENSE_NAMES[family][0]} as "
            "published by the Free Software Foundation",
        )
        for family in ("GPL", "LGPL", "AGPL")
    },
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License",
    ),
    "CC-BY-SA": (
        "under a Creative Commons Attribution-ShareAlike 4.0 International License",
    ),
    "CC-BY-ND": (
        "under a Creative Commons Attribution-NoDerivatives 4.0 International License",
    ),
    "public-domain": (
        "This is free and unencumbered software released into the public domain",
        "This work is dedicated to the public domain",
    ),
    "all-rights-reserved": (
        "All rights reserved",
        "No part of this publication may be reproduced without prior written permission",
        "Alle Rechte vorbehalten",
        "Tous droits réservés",
        "Todos los derechos reservados",
    ),
}

# Boilerplate that often appears next to a notice without affecting its license family.
BOILERPLATE_PHRASES = (
    "Copyright (c) the authors",
    "Copyright the contributors. All rights reserved",
    "This work is",
    "This project is",
    "version 3",
    "either version 2 of the License, or any later version",
    "See the LICENSE file for details",
)

# Sentences that resemble notices but grant none of the supported licenses.
HARD_NEGATIVES = (
    "The pharmacy is licensed under state law",
    "He was released under the terms of a bail agreement",
    "She studied at MIT before she got her pilot license",
    "The Apache helicopter is available in version 2",
    "The museum is open to the general public",
    "All seats are reserved, and human rights are for all",
    "Funds are distributed under the supervision of the foundation",
    "The novel was published under a pen name",
    "Licensed under the Example Corporation End User License, Version 2.0",
    "This work is licensed under a commercial license",
    "Released under the Eclipse Public License",
    "SPDX-License-Identifier: ISC",
    "A creative use of the commons needs no attribution",
    "The gnu is a large antelope of the lesser plains",
    "Permission is granted to park here free of charge",
    "This source of water is in the public domain of the town",
)

TEMPLATES = {
    family: (
        *(
            grant.format(name)
            for name in LICENSE_NAMES.get(family, ())
            for grant in GRANTS
        ),
        *(
            tag.format(name)
            for name in SPDX_IDENTIFIERS.get(family, ())
            for tag in TAGS
        ),
        *CLAUSES.get(family, ()),
    )
    for family in LICENSE_NAMES | CLAUSES
}
