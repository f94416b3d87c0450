"""Default templates for licence scanning."""

from __future__ import annotations

from importlib import resources

# Common phrasings of a licence notice.
NOTICE_TEMPLATES = (
    "Licensed under {}.",
    "Released under {}.",
    "Distributed under {}.",
    "This work is licensed under {}.",
    "This project is licensed under {}.",
    "This software is licensed under the terms of {}.",
    "Text is available under {}.",
)

# SPDX identifiers mapped to the licence names used in notices.
LICENSE_NAMES = {
    "AGPL-3.0": ("the GNU Affero General Public License, version 3", "the AGPLv3"),
    "Apache-2.0": ("the Apache License, Version 2.0", "the Apache 2.0 License"),
    "BSD-2-Clause": ("the BSD 2-Clause License",),
    "BSD-3-Clause": ("the BSD 3-Clause License",),
    "CC0-1.0": (
        "CC0 1.0",
        "the Creative Commons CC0 1.0 Universal Public Domain Dedication",
    ),
    "GFDL-1.3": ("the GNU Free Documentation License, version 1.3",),
    "GPL-2.0": ("the GNU General Public License, version 2", "the GPLv2"),
    "GPL-3.0": ("the GNU General Public License, version 3", "the GPLv3"),
    "ISC": ("the ISC License",),
    "LGPL-2.1": ("the GNU Lesser General Public License, version 2.1",),
    "LGPL-3.0": ("the GNU Lesser General Public License, version 3",),
    "MIT": ("the MIT License",),
    "MPL-2.0": ("the Mozilla Public License, version 2.0",),
    "Unlicense": ("the Unlicense",),
}

# Creative Commons licence abbreviations mapped to their full names.
CREATIVE_COMMONS = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}


def standard_templates() -> list[tuple[str, str]]:
    """Return (licence name, text) pairs for one-line notices and the short licences and headers in `license_texts`."""
    names = LICENSE_NAMES | {
        f"CC-{short_name}-{version}": (
            f"CC {short_name} {version}",
            f"a Creative Commons {full_name} {version} {scope} License",
        )
        for short_name, full_name in CREATIVE_COMMONS.items()
        for version, scope in (("3.0", "Unported"), ("4.0", "International"))
    }
    files = sorted(
        resources.files(__package__).joinpath("license_texts").iterdir(),
        key=lambda file: file.name,
    )
    return [
        ("All-Rights-Reserved", "All rights reserved."),
        *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in names),
        *(
            (spdx, template.format(name))
            for spdx in names
            for name in names[spdx]
            for template in NOTICE_TEMPLATES
        ),
        *(
            (file.name.removesuffix(".txt"), file.read_text(encoding="utf-8"))
            for file in files
        ),
    ]
