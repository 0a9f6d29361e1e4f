"""Common license names and the standard notices recommended for file headers."""

from __future__ import annotations

# A plain "All rights reserved" notice. It applies only when no license grant is found.
PROPRIETARY = "LicenseRef-Proprietary"

# Common license names, keyed by SPDX identifier.
LICENSE_NAMES = {
    "AGPL-3.0": ("GNU Affero General Public License, version 3", "AGPL v3"),
    "Apache-2.0": ("Apache License, Version 2.0", "Apache 2.0 License"),
    "BSD-2-Clause": ("BSD 2-Clause License", "Simplified BSD License"),
    "BSD-3-Clause": ("BSD 3-Clause License", "New BSD License"),
    "CC-BY-4.0": (
        "Creative Commons Attribution 4.0 International License",
        "CC BY 4.0",
    ),
    "CC-BY-NC-4.0": (
        "Creative Commons Attribution-NonCommercial 4.0 International License",
        "CC BY-NC 4.0",
    ),
    "CC-BY-ND-4.0": (
        "Creative Commons Attribution-NoDerivatives 4.0 International License",
        "CC BY-ND 4.0",
    ),
    "CC-BY-SA-4.0": (
        "Creative Commons Attribution-ShareAlike 4.0 International License",
        "CC BY-SA 4.0",
    ),
    "CC0-1.0": ("CC0 1.0 Universal", "CC0 1.0 Public Domain Dedication"),
    "GFDL-1.2": ("GNU Free Documentation License, Version 1.2",),
    "GFDL-1.3": ("GNU Free Documentation License, Version 1.3",),
    "GPL-1.0": ("GNU General Public License, version 1",),
    "GPL-2.0": ("GNU General Public License, version 2", "GPL v2"),
    "GPL-3.0": ("GNU General Public License, version 3", "GPL v3"),
    "ISC": ("ISC License",),
    "LGPL-2.0": ("GNU Library General Public License, version 2",),
    "LGPL-2.1": ("GNU Lesser General Public License, version 2.1", "LGPL v2.1"),
    "LGPL-3.0": ("GNU Lesser General Public License, version 3", "LGPL v3"),
    "MIT": ("MIT License",),
    "MPL-1.1": ("Mozilla Public License, Version 1.1",),
    "MPL-2.0": ("Mozilla Public License, Version 2.0", "MPL 2.0"),
    "Unlicense": ("Unlicense",),
}

_PHRASE_TEMPLATES = (
    "{}",
    "Licensed under the {}",
    "Released under the {}",
    "This work is licensed under the {}",
)

_GNU_NOTICE = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the GNU {} as "
    "published by the Free Software Foundation, either version {} of the License, or (at your option) any later "
    "version."
)
_BSD_NOTICE = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted provided that "
    "the following conditions are met: Redistributions of source code must retain the above copyright notice, this "
    "list of conditions and the following disclaimer. Redistributions in binary form must reproduce the above "
    "copyright notice, this list of conditions and the following disclaimer in the documentation and/or other "
    "materials provided with the distribution."
)

# Grant clauses from the license texts and their standard headers.
NOTICES = {
    "AGPL-3.0": _GNU_NOTICE.format("Affero General Public License", 3),
    "Apache-2.0": (
        'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in '
        "compliance with the License. You may obtain a copy of the License at"
    ),
    "BSD-2-Clause": _BSD_NOTICE,
    "BSD-3-Clause": (
        f"{_BSD_NOTICE} Neither the name of the copyright holder nor the names of its contributors may be used to endorse "
        "or promote products derived from this software without specific prior written permission."
    ),
    "GPL-1.0": _GNU_NOTICE.format("General Public License", 1),
    "GPL-2.0": _GNU_NOTICE.format("General Public License", 2),
    "GPL-3.0": _GNU_NOTICE.format("General Public License", 3),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is "
        "hereby granted, provided that the above copyright notice and this permission notice appear in all copies."
    ),
    "LGPL-2.0": _GNU_NOTICE.format("Library General Public License", 2),
    "LGPL-2.1": _GNU_NOTICE.format("Lesser General Public License", 2.1),
    "LGPL-3.0": _GNU_NOTICE.format("Lesser General Public License", 3),
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        'documentation files (the "Software"), to deal in the Software without restriction, including without '
        "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the "
        "Software, and to permit persons to whom the Software is furnished to do so, subject to the following "
        "conditions:"
    ),
    "MPL-2.0": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
        "was not distributed with this file, You can obtain one at"
    ),
    "Unlicense": "This is free and unencumbered software released into the public domain.",
}

# (license identifier, template text) pairs to match against.
TEMPLATES = (
    *(
        (spdx, template.format(name))
        for spdx, names in LICENSE_NAMES.items()
        for name in names
        for template in _PHRASE_TEMPLATES
    ),
    *((spdx, f"SPDX-License-Identifier: {spdx}") for spdx in LICENSE_NAMES),
    *NOTICES.items(),
    (PROPRIETARY, "All rights reserved."),
    (PROPRIETARY, "Copyright (c) All rights reserved."),
)
