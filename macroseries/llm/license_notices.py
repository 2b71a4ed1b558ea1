"""Default license notices for license detection."""

from collections.abc import Mapping, Sequence

Notices = Mapping[str, Sequence[str]]
"""Mapping from license identifier to its notice texts."""

# Creative Commons license conditions, keyed by abbreviation.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_LICENSES = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")


def _creative_commons_notices(code: str) -> list[str]:
    name = "-".join(_CC_CONDITIONS[part] for part in code.split("-"))
    return [f"CC {code} 4.0", f"Creative Commons {name} 4.0 International License"]


def _gnu_notices(name: str, version: str) -> list[str]:
    return [
        f"GNU {name} Public License, version {version}",
        f"GNU {name} Public License as published by the Free Software Foundation, either version"
        f" {version} of the License",
    ]


# Common one-line declarations and standard headers of public licenses, keyed by SPDX identifier.
COMMON_NOTICES: Notices = {
    "AGPL-3.0": _gnu_notices("Affero General", "3"),
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "www.apache.org/licenses/LICENSE-2.0",
    ],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from"
        " this software without specific prior written permission",
    ],
    **{f"CC-{code}-4.0": _creative_commons_notices(code) for code in _CC_LICENSES},
    "CC0-1.0": ["CC0 1.0 Universal"],
    "GPL-2.0": _gnu_notices("General", "2"),
    "GPL-3.0": _gnu_notices("General", "3"),
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
        " without fee is hereby granted",
    ],
    "LGPL-2.1": _gnu_notices("Lesser General", "2.1"),
    "LGPL-3.0": _gnu_notices("Lesser General", "3"),
    "LicenseRef-All-Rights-Reserved": ["All rights reserved"],
    "MIT": [
        "under the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this"
        ' software and associated documentation files (the "Software"), to deal in the Software'
        " without restriction",
    ],
    "MPL-2.0": ["Mozilla Public License, v. 2.0", "Mozilla Public License Version 2.0"],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain"
    ],
}
