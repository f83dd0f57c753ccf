"""Text templates for license detection."""

from typing import NamedTuple

# Template kinds. A notice is the standard text that a license prescribes, and allows fuzzy matching. A declaration
# is a short statement or tag that applies a license. A reservation of rights counts only if no license applies.
# A mention names a license without applying it.
NOTICE = "notice"
DECLARATION = "declaration"
RESERVATION = "reservation"
MENTION = "mention"

# A template placeholder, such as ``<holder>``, matches a few arbitrary words or none.
PLACEHOLDER_PATTERN = "<[a-z ]+>"


class LicenseTemplate(NamedTuple):
    """A text passage that identifies a license, labeled with its SPDX identifier."""

    license: str
    text: str
    kind: str = NOTICE


# The standard notices that the licenses themselves prescribe.
_APACHE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
in compliance with the License. You may obtain a copy of the License at
http://www.apache.org/licenses/LICENSE-2.0"""

_MIT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including
without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software"""

_ISC = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee
is hereby granted, provided that the above copyright notice and this permission notice appear in all
copies."""

_BSD = """Redistribution and use in source and binary forms, with or without modification, are permitted
provided that the following conditions are met: <bullet> Redistributions of source code must retain the above
copyright notice, this list of conditions and the following disclaimer. <bullet> Redistributions in binary form
must reproduce the above copyright notice, this list of conditions and the following disclaimer in the
documentation and/or other materials provided with the distribution."""

_BSD_THIRD_CLAUSE = """<bullet> Neither the name of <holder> nor the names of its contributors may be used
to endorse or promote products derived from this software without specific prior written permission."""

_GNU = """is free software: you can redistribute it and/or modify it under the terms of the {name} as
published by the Free Software Foundation, either version {version} of the License"""

_GNU_HEADING = """{name} Version {version}, {issued} Copyright (C)"""

_MOZILLA = """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
of the MPL was not distributed with this file, You can obtain one at"""

# SPDX identifier, full name, version and release date of the GNU licenses.
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)

# The Creative Commons licenses by code, and their versions in use.
_CREATIVE_COMMONS_LICENSES = {
    "BY": "Attribution",
    "BY-SA": "Attribution-ShareAlike",
    "BY-ND": "Attribution-NoDerivatives",
    "BY-NC": "Attribution-NonCommercial",
    "BY-NC-SA": "Attribution-NonCommercial-ShareAlike",
    "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives",
}
_CREATIVE_COMMONS_VERSIONS = ("3.0", "4.0")

_LICENSE_NAMES = (
    ("Apache-2.0", "the Apache License, Version 2.0"),
    ("Apache-2.0", "the Apache License 2.0"),
    ("MIT", "the MIT License"),
    ("ISC", "the ISC License"),
    ("BSD-2-Clause", "the BSD 2-Clause"),
    ("BSD-3-Clause", "the BSD 3-Clause"),
    ("MPL-1.1", "the Mozilla Public License, Version 1.1"),
    ("MPL-2.0", "the Mozilla Public License, Version 2.0"),
    ("CC0-1.0", "CC0 1.0"),
    *(
        (identifier, f"the {name}, version {version}")
        for identifier, name, version, _ in _GNU_LICENSES
    ),
    *(
        (f"CC-{code}-{version}", f"{name_variant} {version}")
        for code, name in _CREATIVE_COMMONS_LICENSES.items()
        for version in _CREATIVE_COMMONS_VERSIONS
        for name_variant in (
            f"CC {code}",
            f"a Creative Commons {name}",
            f"the Creative Commons {name}",
        )
    ),
)

# Phrases that form a declaration when followed by a license name.
_GRANT_PHRASES = (
    "licensed under",
    "released under",
    "distributed under",
    "available under",
    "under the terms of",
)

DEFAULT_TEMPLATES = (
    LicenseTemplate("Apache-2.0", _APACHE),
    LicenseTemplate("MIT", _MIT),
    LicenseTemplate("ISC", _ISC),
    LicenseTemplate("BSD-2-Clause", _BSD),
    LicenseTemplate("BSD-3-Clause", f"{_BSD} {_BSD_THIRD_CLAUSE}"),
    LicenseTemplate("MPL-2.0", _MOZILLA),
    LicenseTemplate(
        "MPL-1.1", "are subject to the Mozilla Public License Version 1.1", DECLARATION
    ),
    LicenseTemplate(
        "Unlicense",
        "This is free and unencumbered software released into the public domain.",
    ),
    LicenseTemplate(
        "CC0-1.0", "Creative Commons Legal Code CC0 1.0 Universal", DECLARATION
    ),
    LicenseTemplate(
        "LicenseRef-All-Rights-Reserved", "All rights reserved", RESERVATION
    ),
    *(
        LicenseTemplate(
            identifier,
            template_text.format(name=name, version=version, issued=issued),
            kind,
        )
        for identifier, name, version, issued in _GNU_LICENSES
        for template_text, kind in ((_GNU, NOTICE), (_GNU_HEADING, DECLARATION))
    ),
    *(
        LicenseTemplate(
            identifier, f"SPDX-License-Identifier: {identifier}", DECLARATION
        )
        for identifier in [*dict(_LICENSE_NAMES), "Unlicense"]
    ),
    *(
        LicenseTemplate(identifier, name, MENTION)
        for identifier, name in _LICENSE_NAMES
    ),
    *(
        LicenseTemplate(
            identifier,
            f"{negation}{grant} {name}",
            MENTION if negation else DECLARATION,
        )
        for identifier, name in _LICENSE_NAMES
        for grant in _GRANT_PHRASES
        for negation in ("", "not ")
    ),
)
