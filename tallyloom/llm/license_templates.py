"""Default text templates for license detection, labelled with their SPDX identifiers."""

from __future__ import annotations

from typing import NamedTuple


class LicenseTemplate(NamedTuple):
    """Text that identifies a license: a short notice or a distinctive paragraph from the license."""

    license: str
    text: str


# Common one-line notices, and the opening or distinguishing sentences of the standard license headers.
_LICENSE_NOTICES = {
    "LicenseRef-All-Rights-Reserved": ["All rights reserved."],
    "MIT": [
        "under the MIT License",
        "under the terms of the MIT License",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction',
    ],
    "Apache-2.0": [
        "Apache License, Version 2.0",
        "Apache License 2.0",
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ],
    "BSD-2-Clause": [
        "BSD 2-Clause License",
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
        "the following conditions are met",
    ],
    "BSD-3-Clause": [
        "BSD 3-Clause License",
        "nor the names of its contributors may be used to endorse or promote products derived from this software "
        "without specific prior written permission.",
    ],
    "ISC": [
        "under the ISC License",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ],
    "MPL-2.0": [
        "Mozilla Public License Version 2.0",
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was "
        "not distributed with this file, You can obtain one at",
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
    "CC0-1.0": ["CC0 1.0 Universal"],
}

# The (variant, version) of each GNU license.
_GNU_LICENSES = {
    "GPL-2.0": ("General", "2"),
    "GPL-3.0": ("General", "3"),
    "LGPL-2.1": ("Lesser General", "2.1"),
    "LGPL-3.0": ("Lesser General", "3"),
    "AGPL-3.0": ("Affero General", "3"),
}

# Creative Commons license conditions, their valid combinations, and the versions in use.
_CC_CONDITIONS = {
    "BY": "Attribution",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
    "SA": "ShareAlike",
}
_CC_COMBINATIONS = ("BY", "BY-SA", "BY-ND", "BY-NC", "BY-NC-SA", "BY-NC-ND")
_CC_VERSIONS = ("3.0", "4.0")


def _gnu_notices(variant: str, version: str) -> list[str]:
    name = f"GNU {variant} Public License"
    return [
        f"{name}, version {version}",
        f"{name} as published by the Free Software Foundation, either version {version} of the License",
    ]


def _cc_notices(conditions: str, version: str) -> list[str]:
    full_name = "-".join(
        _CC_CONDITIONS[condition] for condition in conditions.split("-")
    )
    return [f"CC {conditions} {version}", f"Creative Commons {full_name} {version}"]


def standard_templates() -> list[LicenseTemplate]:
    """Return templates for common software and content licenses, plus the "All rights reserved" notice."""
    notices = _LICENSE_NOTICES | {
        spdx_id: _gnu_notices(*parts) for spdx_id, parts in _GNU_LICENSES.items()
    }
    for version in _CC_VERSIONS:
        notices |= {
            f"CC-{conditions}-{version}": _cc_notices(conditions, version)
            for conditions in _CC_COMBINATIONS
        }
    return [
        LicenseTemplate(spdx_id, text)
        for spdx_id, texts in notices.items()
        for text in texts
    ]
