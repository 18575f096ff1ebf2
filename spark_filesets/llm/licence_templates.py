"""Templates for the licence scanner: short phrases and the standard notices of common public licences."""

from __future__ import annotations

from typing import NamedTuple


class Template(NamedTuple):
    label: str
    text: str


# The phrases that most documents use to declare their licence.
BASE_PHRASES = (
    Template("mit", "under the mit license"),
    Template("apache-2", "apache license version 2"),
    Template("cc-by-nc", "cc by nc"),
)

# Alternative spellings of each licence's name, keyed by label.
_NAMES = {
    "agpl-3": (
        "GNU Affero General Public License, version 3",
        "SPDX-License-Identifier: AGPL-3.0",
    ),
    "all-rights-reserved": ("All rights reserved",),
    "apache-2": ("Apache License 2.0", "SPDX-License-Identifier: Apache-2.0"),
    "bsd-2": ("BSD 2-Clause License", "SPDX-License-Identifier: BSD-2-Clause"),
    "bsd-3": ("BSD 3-Clause License", "SPDX-License-Identifier: BSD-3-Clause"),
    "cc-by": ("CC BY 4.0", "Creative Commons Attribution 4.0"),
    "cc-by-nc": ("Creative Commons Attribution-NonCommercial",),
    "cc-by-nd": ("CC BY-ND", "Creative Commons Attribution-NoDerivatives"),
    "cc-by-sa": ("CC BY-SA", "Creative Commons Attribution-ShareAlike"),
    "cc0": ("CC0 1.0 Universal", "SPDX-License-Identifier: CC0-1.0"),
    "gpl-2": (
        "GNU General Public License, version 2",
        "SPDX-License-Identifier: GPL-2.0",
    ),
    "gpl-3": (
        "GNU General Public License, version 3",
        "SPDX-License-Identifier: GPL-3.0",
    ),
    "isc": ("under the ISC License", "SPDX-License-Identifier: ISC"),
    "lgpl-3": (
        "GNU Lesser General Public License, version 3",
        "SPDX-License-Identifier: LGPL-3.0",
    ),
    "mit": ("under the terms of the MIT License", "SPDX-License-Identifier: MIT"),
    "mpl-2": (
        "Mozilla Public License, version 2.0",
        "SPDX-License-Identifier: MPL-2.0",
    ),
}

_GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the
    GNU {name} as published by the Free Software Foundation, either version {version} of the License, or (at your
    option) any later version."""

_BSD_CONDITIONS = """Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: 1. Redistributions of source code must retain the above
    copyright notice, this list of conditions and the following disclaimer. 2. Redistributions in binary form must
    reproduce the above copyright notice, this list of conditions and the following disclaimer in the documentation
    and/or other materials provided with the distribution."""

# The official grant text or file header of each licence, keyed by label.
NOTICES = {
    "agpl-3": _GNU_NOTICE.format(name="Affero General Public License", version=3),
    "apache-2": """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
        compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0
        Unless required by applicable law or agreed to in writing, software distributed under the License is
        distributed on an "AS IS" BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied.""",
    "bsd-2": _BSD_CONDITIONS,
    "bsd-3": f"""{_BSD_CONDITIONS} 3. Neither the name of the copyright holder nor the names of its contributors may be
        used to endorse or promote products derived from this software without specific prior written permission.""",
    "gpl-2": _GNU_NOTICE.format(name="General Public License", version=2),
    "gpl-3": _GNU_NOTICE.format(name="General Public License", version=3),
    "isc": """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
        hereby granted, provided that the above copyright notice and this permission notice appear in all copies.""",
    "lgpl-3": _GNU_NOTICE.format(name="Lesser General Public License", version=3),
    "mit": """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
        associated documentation files (the "Software"), to deal in the Software without restriction, including
        without limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
        copies of the Software, and to permit persons to whom the Software is furnished to do so, subject to the
        following conditions: The above copyright notice and this permission notice shall be included in all copies
        or substantial portions of the Software.""",
    "mpl-2": """This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the
        MPL was not distributed with this file, You can obtain one at https://mozilla.org/MPL/2.0/.""",
    "unlicense": """This is free and unencumbered software released into the public domain. Anyone is free to copy,
        modify, publish, use, compile, sell, or distribute this software, either in source code form or as a
        compiled binary, for any purpose, commercial or non-commercial, and by any means.""",
}

TEMPLATES = (
    *BASE_PHRASES,
    *(Template(label, name) for label, names in _NAMES.items() for name in names),
    *(Template(label, notice) for label, notice in NOTICES.items()),
)
