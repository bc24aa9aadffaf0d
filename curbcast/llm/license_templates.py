"""Text templates for detecting common licenses and rights notices."""

from __future__ import annotations

from dataclasses import dataclass

# Ordered from least to most restrictive.
CATEGORIES = ("public_domain", "permissive", "copyleft", "restricted", "proprietary")


@dataclass(frozen=True)
class LicenseTemplate:
    """A license text or notice. A match must include the ``required`` words, which distinguish similar licenses."""

    license: str
    category: str
    text: str
    required: str = ""


# Standard texts of licenses that are usually quoted in full.
_WARRANTY_DISCLAIMER = """The software is provided "as is", without warranty of any kind, express or implied, including but not
limited to the warranties of merchantability, fitness for a particular purpose and noninfringement."""
_LIABILITY_CLAUSE = """be liable for any claim, damages or other liability, whether in an action of contract, tort or otherwise,
arising from, out of or in connection with the software or the use or other dealings in the software."""

MIT = f"""Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated
documentation files (the "Software"), to deal in the Software without restriction, including without limitation the
rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software, and to permit
persons to whom the Software is furnished to do so, subject to the following conditions: The above copyright notice
and this permission notice shall be included in all copies or substantial portions of the Software. {_WARRANTY_DISCLAIMER}
In no event shall the authors or copyright holders {_LIABILITY_CLAUSE}"""

ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby
granted, provided that the above copyright notice and this permission notice appear in all copies."""

BSD_2_CLAUSE = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: Redistributions of source code must retain the above copyright notice,
this list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above
copyright notice, this list of conditions and the following disclaimer in the documentation and/or other materials
provided with the distribution."""

BSD_3_CLAUSE = f"""{BSD_2_CLAUSE} Neither the name of the copyright holder nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

APACHE_2 = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at. Unless required by applicable law or agreed to in
writing, software distributed under the License is distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF
ANY KIND, either express or implied. See the License for the specific language governing permissions and limitations
under the License."""

MPL_2 = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL
was not distributed with this file, You can obtain one at"""

UNLICENSE = """This is free and unencumbered software released into the public domain. Anyone is free to copy, modify,
publish, use, compile, sell, or distribute this software, either in source code form or as a compiled binary, for any
purpose, commercial or non-commercial, and by any means."""

_GNU_HEADER = """This program is free software: you can redistribute it and/or modify it under the terms of the {name}
as published by the Free Software Foundation, either version {version} of the License, or (at your option) any later
version."""

# (identifier, name qualifier, version)
_GNU_FAMILY = (
    ("GPL-2.0", "", "2"),
    ("GPL-3.0", "", "3"),
    ("LGPL-2.1", "Lesser", "2.1"),
    ("LGPL-3.0", "Lesser", "3"),
    ("AGPL-3.0", "Affero", "3"),
)

# (code, name, category)
_CREATIVE_COMMONS_FAMILY = (
    ("BY", "Attribution", "permissive"),
    ("BY-SA", "Attribution-ShareAlike", "copyleft"),
    ("BY-ND", "Attribution-NoDerivatives", "restricted"),
    ("BY-NC", "Attribution-NonCommercial", "restricted"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike", "restricted"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives", "restricted"),
)


def _build_notice_template(
    identifier: str, category: str, name: str, required: str
) -> LicenseTemplate:
    """Build an "under <name>" template. The verb is omitted as it varies (licensed, released, published, distributed)."""
    return LicenseTemplate(identifier, category, f"under {name}", required)


def _build_gnu_templates(
    identifier: str, qualifier: str, version: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    name = f"GNU {qualifier} General Public License"
    required = f"GNU {qualifier} {version}"
    header = LicenseTemplate(
        identifier, "copyleft", _GNU_HEADER.format(name=name, version=version), required
    )
    return header, _build_notice_template(
        identifier, "copyleft", f"the {name}, version {version}", required
    )


def _build_cc_templates(
    code: str, name: str, category: str
) -> tuple[LicenseTemplate, LicenseTemplate]:
    return (
        _build_notice_template(
            f"CC-{code}-4.0", category, f"CC {code} 4.0", f"CC {code} 4"
        ),
        _build_notice_template(
            f"CC-{code}-4.0",
            category,
            f"a Creative Commons {name} 4.0 International License",
            f"{name} 4",
        ),
    )


TEMPLATES = (
    LicenseTemplate("MIT", "permissive", MIT),
    _build_notice_template("MIT", "permissive", "the MIT License", "MIT"),
    LicenseTemplate("ISC", "permissive", ISC),
    _build_notice_template("ISC", "permissive", "the ISC License", "ISC"),
    LicenseTemplate("BSD-2-Clause", "permissive", BSD_2_CLAUSE),
    _build_notice_template(
        "BSD-2-Clause", "permissive", "the BSD 2-Clause License", "BSD 2"
    ),
    LicenseTemplate("BSD-3-Clause", "permissive", BSD_3_CLAUSE, "endorse"),
    _build_notice_template(
        "BSD-3-Clause", "permissive", "the BSD 3-Clause License", "BSD 3"
    ),
    LicenseTemplate("Apache-2.0", "permissive", APACHE_2, "Apache"),
    _build_notice_template(
        "Apache-2.0", "permissive", "the Apache License, Version 2.0", "Apache 2"
    ),
    LicenseTemplate("MPL-2.0", "copyleft", MPL_2, "Mozilla 2"),
    _build_notice_template(
        "MPL-2.0", "copyleft", "the Mozilla Public License 2.0", "Mozilla 2"
    ),
    *[template for spec in _GNU_FAMILY for template in _build_gnu_templates(*spec)],
    *[
        template
        for spec in _CREATIVE_COMMONS_FAMILY
        for template in _build_cc_templates(*spec)
    ],
    _build_notice_template("CC0-1.0", "public_domain", "CC0 1.0", "CC0"),
    LicenseTemplate("Unlicense", "public_domain", UNLICENSE),
    LicenseTemplate("All-Rights-Reserved", "proprietary", "All rights reserved"),
)
