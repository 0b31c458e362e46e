"""License notice templates used for license detection."""

from typing import NamedTuple


class Template(NamedTuple):
    """A notice text and the license it indicates, as an SPDX identifier where one exists."""

    license: str
    text: str


# Distinctive sentences from well-known licenses and their standard headers.
_TEXT_TEMPLATES = [
    Template("LicenseRef-Proprietary", "All rights reserved."),
    Template("LicenseRef-Proprietary", "Alle Rechte vorbehalten."),
    Template("LicenseRef-Proprietary", "Tous droits réservés."),
    Template("LicenseRef-Proprietary", "Todos los derechos reservados."),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
        'software and associated documentation files (the "Software"), to deal in the Software '
        "without restriction",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or "
        "without fee is hereby granted, provided that the above copyright notice and this "
        "permission notice appear in all copies.",
    ),
    Template(
        "BSD-2-Clause",
        "Redistribution and use in source and binary forms, with or without modification, are "
        "permitted provided that the following conditions are met",
    ),
    Template(
        "BSD-3-Clause",
        "nor the names of its contributors may be used to endorse or promote products derived "
        "from this software without specific prior written permission.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0.",
    ),
    Template(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
]

_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}
_CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}

# License names as they appear after phrases such as "licensed under".
_LICENSE_NAMES = [
    ("MIT", "the MIT License"),
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("BSD-2-Clause", "the BSD 2-Clause License"),
    ("BSD-3-Clause", "the BSD 3-Clause License"),
    ("MPL-2.0", "the Mozilla Public License 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (spdx, f"the GNU {variant} Public License, version {version}")
        for spdx, (variant, version) in _GNU_LICENSES.items()
    ),
    *(
        (f"CC-{code}-{version}", f"CC {code} {version}")
        for code in _CREATIVE_COMMONS
        for version in ("3.0", "4.0")
    ),
    *(
        (f"CC-{code}-{version}", f"a Creative Commons {name} {version}")
        for code, name in _CREATIVE_COMMONS.items()
        for version in ("3.0", "4.0")
    ),
]
_GNU_HEADER = (
    "under the terms of the GNU {} Public License as published by the Free Software Foundation, "
    "either version {} of the License"
)

COMMON_LICENSES = [
    *_TEXT_TEMPLATES,
    *(
        Template(spdx, _GNU_HEADER.format(*parts))
        for spdx, parts in _GNU_LICENSES.items()
    ),
    *(
        Template(spdx, f"{verb} under {name}")
        for spdx, name in _LICENSE_NAMES
        for verb in ("Licensed", "Released", "Distributed")
    ),
    *(
        Template(spdx, f"SPDX-License-Identifier: {spdx}")
        for spdx in dict(_LICENSE_NAMES)
    ),
]
