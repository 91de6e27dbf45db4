"""Templates for common public licenses: their standard notices and the opening lines of their full texts."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    """One variant of a license notice. Braces mark required phrases, all of which a match must contain.

    Required phrases distinguish the license from similar ones, and a license declaration from a passing mention.
    """

    license: str
    text: str


def _build_gnu_templates(
    license_id: str, name: str, version: str, release_date: str
) -> list[Template]:
    return [
        Template(
            license_id,
            f"licensed {{under}} the {{{name} License}}, version {{{version}}}",
        ),
        Template(
            license_id,
            f"is free software: you can {{redistribute it}} and/or modify it under the terms of the {{{name} "
            f"License}} as published by the Free Software Foundation, either {{version {version}}} of the License, "
            "or (at your option) any later version.",
        ),
        Template(
            license_id,
            f"{{{name} License Version {version}, {release_date}}} Copyright",
        ),
    ]


def _build_creative_commons_templates(code: str, name: str) -> list[Template]:
    legacy_name = name.replace("NoDerivatives", "NoDerivs")
    titles_by_version = {"2.0": legacy_name, "3.0": legacy_name, "4.0": name}
    return [
        Template(f"CC-{code}-{version}", text)
        for version, title in titles_by_version.items()
        for text in (
            f"licensed {{under}} {{CC {code} {version}}}",
            f"licensed {{under}} a {{Creative Commons {title} {version}}} License",
        )
    ]


_BSD_TWO_CLAUSES = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: 1. Redistributions of source code must retain the above copyright notice, "
    "this list of conditions and the following disclaimer. 2. Redistributions in binary form must reproduce the "
    "above copyright notice, this list of conditions and the following disclaimer in the documentation and/or "
    "other materials provided with the distribution."
)

# Licenses are named by SPDX identifier. The longer templates are quoted from the license texts.
_NOTICES = (
    Template("LicenseRef-All-Rights-Reserved", "{All rights reserved}"),
    Template("MIT", "released {under} the {MIT License}"),
    Template("MIT", "licensed {under} the {MIT License}"),
    Template(
        "MIT",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and "
        'associated documentation files (the "Software"), to deal in the Software without restriction, including '
        "without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell "
        "copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the "
        "following conditions: The above copyright notice and this permission notice shall be included in all "
        "copies or substantial portions of the Software.",
    ),
    Template("Apache-2.0", "Licensed {under} the {Apache License}, Version {2.0}"),
    Template(
        "Apache-2.0",
        'Licensed under the {Apache License}, Version {2.0} (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at",
    ),
    Template("BSD-2-Clause", _BSD_TWO_CLAUSES),
    Template(
        "BSD-3-Clause",
        _BSD_TWO_CLAUSES
        + " 3. Neither the name of the copyright holder nor the names of its contributors may be "
        "used to {endorse or promote} products derived from this software without specific prior written permission.",
    ),
    Template(
        "ISC",
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies.",
    ),
    Template(
        "MPL-2.0",
        "This Source Code Form is subject to the terms of the {Mozilla Public License}, v. {2.0}.",
    ),
    Template(
        "Unlicense",
        "This is free and {unencumbered} software released into the public domain.",
    ),
    *_build_gnu_templates("GPL-1.0", "GNU General Public", "1", "February 1989"),
    *_build_gnu_templates("GPL-2.0", "GNU General Public", "2", "June 1991"),
    *_build_gnu_templates("GPL-3.0", "GNU General Public", "3", "29 June 2007"),
    *_build_gnu_templates("LGPL-2.0", "GNU Library General Public", "2", "June 1991"),
    *_build_gnu_templates(
        "LGPL-2.1", "GNU Lesser General Public", "2.1", "February 1999"
    ),
    *_build_gnu_templates("LGPL-3.0", "GNU Lesser General Public", "3", "29 June 2007"),
    *_build_gnu_templates(
        "AGPL-3.0", "GNU Affero General Public", "3", "19 November 2007"
    ),
    Template(
        "GFDL-1.2",
        "{GNU Free Documentation License Version 1.2, November 2002} Copyright",
    ),
    Template(
        "GFDL-1.3",
        "{GNU Free Documentation License Version 1.3, 3 November 2008} Copyright",
    ),
    Template("Apache-2.0", "{Apache License Version 2.0, January 2004}"),
    Template("MPL-1.1", "{Mozilla Public License Version 1.1} 1. {Definitions}"),
    Template("MPL-2.0", "{Mozilla Public License Version 2.0} 1. {Definitions}"),
    Template(
        "Artistic-1.0-Perl",
        'The "{Artistic License}" Preamble The intent of this document is to state',
    ),
    Template("CC0-1.0", "{CC0 1.0} Universal Public Domain Dedication"),
    Template("CC0-1.0", "Creative Commons {Legal Code CC0 1.0} Universal"),
    *_build_creative_commons_templates("BY", "Attribution"),
    *_build_creative_commons_templates("BY-SA", "Attribution-ShareAlike"),
    *_build_creative_commons_templates("BY-ND", "Attribution-NoDerivatives"),
    *_build_creative_commons_templates("BY-NC", "Attribution-NonCommercial"),
    *_build_creative_commons_templates(
        "BY-NC-SA", "Attribution-NonCommercial-ShareAlike"
    ),
    *_build_creative_commons_templates(
        "BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"
    ),
)

_SPDX_LICENSE_IDS = dict.fromkeys(
    notice.license for notice in _NOTICES if not notice.license.startswith("LicenseRef")
)

TEMPLATES = (
    *_NOTICES,
    *(
        Template(license_id, f"{{SPDX-License-Identifier: {license_id}}}")
        for license_id in _SPDX_LICENSE_IDS
    ),
)
