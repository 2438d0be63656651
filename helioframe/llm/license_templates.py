"""License notice templates used for license detection."""

from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
STRICTNESS_ORDER = (PERMISSIVE, COPYLEFT, RESTRICTED)


class LicenseTemplate(NamedTuple):
    """A license identifier, its category (``terms``), and the notice text to match (``wording``)."""

    license: str
    terms: str
    wording: str


# Maps each SPDX identifier to its category, followed by names and opening sentences from its public notices.
_LICENSES = {
    "MIT": (
        PERMISSIVE,
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction',
    ),
    "Apache-2.0": (
        PERMISSIVE,
        "Apache License, Version 2.0",
        "under the Apache License 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ),
    "BSD-2-Clause": (
        PERMISSIVE,
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided "
        "that the following conditions are met",
    ),
    "BSD-3-Clause": (
        PERMISSIVE,
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission",
    ),
    "ISC": (
        PERMISSIVE,
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted",
    ),
    "Unlicense": (
        PERMISSIVE,
        "This is free and unencumbered software released into the public domain",
    ),
    "CC0-1.0": (
        PERMISSIVE,
        "CC0 1.0 Universal",
        "creativecommons.org/publicdomain/zero/1.0",
    ),
    "CC-BY-4.0": (PERMISSIVE, "CC BY 4.0", "Creative Commons Attribution 4.0"),
    "CC-BY-SA-4.0": (
        COPYLEFT,
        "CC BY-SA 4.0",
        "Creative Commons Attribution-ShareAlike 4.0",
    ),
    "MPL-2.0": (
        COPYLEFT,
        "Mozilla Public License, v. 2.0",
        "Mozilla Public License Version 2.0",
    ),
    "GPL-2.0": (
        COPYLEFT,
        "GNU General Public License v2",
        "General Public License, version 2",
    ),
    "GPL-3.0": (
        COPYLEFT,
        "GNU General Public License v3",
        "General Public License, version 3",
    ),
    "CC-BY-NC-4.0": (
        RESTRICTED,
        "CC BY-NC 4.0",
        "Creative Commons Attribution-NonCommercial 4.0",
    ),
    "CC-BY-ND-4.0": (
        RESTRICTED,
        "CC BY-ND 4.0",
        "Creative Commons Attribution-NoDerivatives 4.0",
    ),
    "CC-BY-NC-SA-4.0": (
        RESTRICTED,
        "CC BY-NC-SA 4.0",
        "Attribution-NonCommercial-ShareAlike 4.0",
    ),
    "CC-BY-NC-ND-4.0": (
        RESTRICTED,
        "CC BY-NC-ND 4.0",
        "Attribution-NonCommercial-NoDerivatives 4.0",
    ),
}

TEMPLATES = (
    *(
        LicenseTemplate(spdx_id, terms, notice)
        for spdx_id, (terms, *notices) in _LICENSES.items()
        for notice in notices
    ),
    # Skip the CC-* licenses: their SPDX tags already contain the short names listed above.
    *(
        LicenseTemplate(spdx_id, terms, f"SPDX-License-Identifier: {spdx_id}")
        for spdx_id, (terms, *_) in _LICENSES.items()
        if not spdx_id.startswith("CC-")
    ),
    LicenseTemplate("GPL", COPYLEFT, "GNU General Public License"),
    LicenseTemplate("LGPL", COPYLEFT, "GNU Lesser General Public License"),
    LicenseTemplate("AGPL", COPYLEFT, "GNU Affero General Public License"),
    LicenseTemplate("All-Rights-Reserved", RESTRICTED, "All rights reserved"),
)
