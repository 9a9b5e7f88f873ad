"""License statement templates, labeled with their SPDX identifiers."""

from collections.abc import Iterator
from typing import NamedTuple

PERMISSIVE = "permissive"
COPYLEFT = "copyleft"
RESTRICTED = "restricted"
PUBLIC_DOMAIN = "public_domain"


class LicenseTemplate(NamedTuple):
    license: str
    category: str
    text: str


# (SPDX identifier, category, names that follow "under" in a license notice)
_LICENSE_NAMES = [
    ("MIT", PERMISSIVE, ["the MIT License"]),
    ("ISC", PERMISSIVE, ["the ISC License"]),
    (
        "Apache-2.0",
        PERMISSIVE,
        ["the Apache License, Version 2.0", "the Apache 2.0 License"],
    ),
    ("BSD-2-Clause", PERMISSIVE, ["the BSD 2-Clause License"]),
    ("BSD-3-Clause", PERMISSIVE, ["the BSD 3-Clause License"]),
    ("MPL-2.0", COPYLEFT, ["the Mozilla Public License, v. 2.0"]),
    ("CC0-1.0", PUBLIC_DOMAIN, ["CC0 1.0 Universal"]),
]

# (SPDX identifier, name, version)
_GNU_LICENSES = [
    ("GPL-2.0", "GNU General Public License", "2"),
    ("GPL-3.0", "GNU General Public License", "3"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3"),
    ("AGPL-3.0", "GNU Affero General Public License", "3"),
]

# Creative Commons license categories and the full names of the license elements.
_CC_CATEGORIES = {
    "BY": PERMISSIVE,
    "BY-SA": COPYLEFT,
    "BY-ND": RESTRICTED,
    "BY-NC": RESTRICTED,
    "BY-NC-SA": RESTRICTED,
    "BY-NC-ND": RESTRICTED,
}
_CC_ELEMENTS = {
    "BY": "Attribution",
    "SA": "ShareAlike",
    "NC": "NonCommercial",
    "ND": "NoDerivatives",
}

# Grants and conditions for licenses that are usually quoted rather than referenced by name.
_MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the
Software, and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The
above copyright notice and this permission notice shall be included in all copies or substantial portions of the
Software."""

_ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""

_BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, this
list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the above copyright
notice, this list of conditions and the following disclaimer in the documentation and/or other materials provided
with the distribution."""

_BSD_THIRD_CLAUSE = """3. Neither the name of the copyright holder nor the names of its contributors may be used to
endorse or promote products derived from this software without specific prior written permission."""

_GNU_GRANT = """free software: you can redistribute it and/or modify it under the terms of the {name} as published by
the Free Software Foundation, either version {version} of the License"""

_UNLICENSE = "This is free and unencumbered software released into the public domain."


def _build_notice_templates(
    license_id: str, category: str, names: list[str]
) -> Iterator[LicenseTemplate]:
    yield LicenseTemplate(
        license_id, category, f"SPDX-License-Identifier: {license_id}"
    )
    for name in names:
        yield LicenseTemplate(license_id, category, f"under {name}")
        if name.startswith("the "):
            yield LicenseTemplate(license_id, category, f"under the terms of {name}")


def _templates() -> Iterator[LicenseTemplate]:
    for license_id, category, names in _LICENSE_NAMES:
        yield from _build_notice_templates(license_id, category, names)
    for license_id, name, version in _GNU_LICENSES:
        yield from _build_notice_templates(
            license_id, COPYLEFT, [f"the {name}, version {version}"]
        )
        yield LicenseTemplate(
            license_id, COPYLEFT, _GNU_GRANT.format(name=name, version=version)
        )
    for code, category in _CC_CATEGORIES.items():
        title = "-".join(_CC_ELEMENTS[element] for element in code.split("-"))
        yield from _build_notice_templates(
            f"CC-{code}-4.0",
            category,
            [f"CC {code} 4.0", f"a Creative Commons {title} 4.0"],
        )
    yield LicenseTemplate("MIT", PERMISSIVE, _MIT_GRANT)
    yield LicenseTemplate("ISC", PERMISSIVE, _ISC_GRANT)
    yield LicenseTemplate("BSD-2-Clause", PERMISSIVE, _BSD_GRANT)
    yield LicenseTemplate(
        "BSD-3-Clause", PERMISSIVE, f"{_BSD_GRANT} {_BSD_THIRD_CLAUSE}"
    )
    yield LicenseTemplate("Unlicense", PUBLIC_DOMAIN, _UNLICENSE)
    yield LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", RESTRICTED, "All rights reserved."
    )


TEMPLATES = tuple(_templates())

# Every template matches this pattern (case-insensitively) at least once every few lines.
LICENSE_KEYWORD_PATTERN = r"licen[cs]|copyright|rights\s+reserved|redistribut|permission|public\s+domain|creative\s+commons|\bcc(0|\W+by)"
