"""Standard text templates for common licenses, keyed by SPDX identifier.

A license may have several templates: one-line notices, a file header, and its text or title.
"""

_GNU_HEADER = (
    "This program is free software: you can redistribute it and/or modify it under the terms of the"
    " {name} as published by the Free Software Foundation, either version {version} of the License,"
    " or (at your option) any later version."
)
# (SPDX identifier, name, version, release date) for each license.
_GNU_LICENSES = (
    ("GPL-1.0", "GNU General Public License", "1", "February 1989"),
    ("GPL-2.0", "GNU General Public License", "2", "June 1991"),
    ("GPL-3.0", "GNU General Public License", "3", "29 June 2007"),
    ("LGPL-2.0", "GNU Library General Public License", "2", "June 1991"),
    ("LGPL-2.1", "GNU Lesser General Public License", "2.1", "February 1999"),
    ("LGPL-3.0", "GNU Lesser General Public License", "3", "29 June 2007"),
    ("AGPL-3.0", "GNU Affero General Public License", "3", "19 November 2007"),
)
_DOCUMENTATION_HEADER = (
    "Permission is granted to copy, distribute and/or modify this document under the terms of the"
    " GNU Free Documentation License, Version {version} or any later version published by the Free"
    " Software Foundation"
)
# (version, release date) for each GNU Free Documentation License release.
_DOCUMENTATION_LICENSES = (("1.2", "November 2002"), ("1.3", "3 November 2008"))
# (abbreviation, name) for each Creative Commons variant.
_CREATIVE_COMMONS = (
    ("BY", "Attribution"),
    ("BY-SA", "Attribution-ShareAlike"),
    ("BY-ND", "Attribution-NoDerivatives"),
    ("BY-NC", "Attribution-NonCommercial"),
    ("BY-NC-SA", "Attribution-NonCommercial-ShareAlike"),
    ("BY-NC-ND", "Attribution-NonCommercial-NoDerivatives"),
)
_BSD_CONDITIONS = (
    "Redistribution and use in source and binary forms, with or without modification, are permitted"
    " provided that the following conditions are met: Redistributions of source code must retain"
    " the above copyright notice, this list of conditions and the following disclaimer."
    " Redistributions in binary form must reproduce the above copyright notice, this list of"
    " conditions and the following disclaimer in the documentation and/or other materials provided"
    " with the distribution."
)
_BSD_THIRD_CONDITION = (
    "Neither the name of the copyright holder nor the names of its contributors may be used to"
    " endorse or promote products derived from this software without specific prior written"
    " permission."
)
_BSD_DISCLAIMER = (
    'This software is provided by the copyright holders and contributors "as is" and any express or'
    " implied warranties, including, but not limited to, the implied warranties of merchantability"
    " and fitness for a particular purpose are disclaimed."
)
_MIT_GRANT = (
    "Permission is hereby granted, free of charge, to any person obtaining a copy of this software"
    ' and associated documentation files (the "Software"), to deal in the Software without'
    " restriction, including without limitation the rights to use, copy, modify, merge, publish,"
    " distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the"
    " Software is furnished to do so, subject to the following conditions:"
)
_ISC_GRANT = (
    "Permission to use, copy, modify, and/or distribute this software for any purpose with or"
    " without fee is hereby granted, provided that the above copyright notice and this permission"
    " notice appear in all copies."
)
_APACHE_HEADER = (
    'Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file'
    " except in compliance with the License. You may obtain a copy of the License at"
    " http://www.apache.org/licenses/LICENSE-2.0 Unless required by applicable law or agreed to in"
    ' writing, software distributed under the License is distributed on an "as is" basis, without'
    " warranties or conditions of any kind, either express or implied. See the License for the"
    " specific language governing permissions and limitations under the License."
)
_MOZILLA_HEADER = (
    "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy"
    " of the MPL was not distributed with this file, You can obtain one at"
    " https://mozilla.org/MPL/2.0/."
)
_OLDER_MOZILLA_HEADER = (
    "The contents of this file are subject to the Mozilla Public License Version 1.1 (the"
    ' "License"); you may not use this file except in compliance with the License. You may obtain'
    " a copy of the License at https://www.mozilla.org/MPL/"
)
_OLDER_MOZILLA_DISCLAIMER = (
    'Software distributed under the License is distributed on an "as is" basis, without warranty of'
    " any kind, either express or implied. See the License for the specific language governing"
    " rights and limitations under the License."
)
_ECLIPSE_HEADER = (
    "This program and the accompanying materials are made available under the terms of the Eclipse"
    " Public License 2.0 which is available at https://www.eclipse.org/legal/epl-2.0/"
)
_CC0_PURPOSE = (
    "The laws of most jurisdictions throughout the world automatically confer exclusive Copyright"
    " and Related Rights (defined below) upon the creator and subsequent owner(s) (each and all, an"
    ' "owner") of an original work of authorship and/or a database (each, a "Work").'
)

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"

_LICENSE_TEXTS = {
    "MIT": [
        "Released under the MIT License.",
        "Licensed under the MIT License.",
        _MIT_GRANT,
    ],
    "ISC": ["Licensed under the ISC License.", _ISC_GRANT],
    "BSD-2-Clause": [_BSD_CONDITIONS, f"{_BSD_CONDITIONS} {_BSD_DISCLAIMER}"],
    "BSD-3-Clause": [
        f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION}",
        f"{_BSD_CONDITIONS} {_BSD_THIRD_CONDITION} {_BSD_DISCLAIMER}",
    ],
    "Apache-2.0": [
        "Licensed under the Apache License, Version 2.0.",
        "Apache License Version 2.0, January 2004 http://www.apache.org/licenses/",
        _APACHE_HEADER,
    ],
    "BSL-1.0": ["Distributed under the Boost Software License, Version 1.0."],
    "EPL-2.0": ["Eclipse Public License - v 2.0", _ECLIPSE_HEADER],
    "MPL-1.1": [
        "Mozilla Public License Version 1.1",
        _OLDER_MOZILLA_HEADER,
        f"{_OLDER_MOZILLA_HEADER} {_OLDER_MOZILLA_DISCLAIMER}",
    ],
    "MPL-2.0": ["Mozilla Public License Version 2.0", _MOZILLA_HEADER],
    **{
        spdx_id: [
            f"This work is licensed under the {name}, version {version}.",
            f"{name} Version {version}, {release_date}",
            _GNU_HEADER.format(name=name, version=version),
        ]
        for spdx_id, name, version, release_date in _GNU_LICENSES
    },
    **{
        f"GFDL-{version}": [
            f"GNU Free Documentation License Version {version}, {release_date}",
            _DOCUMENTATION_HEADER.format(version=version),
        ]
        for version, release_date in _DOCUMENTATION_LICENSES
    },
    **{
        f"CC-{variant}-4.0": [
            f"Licensed under CC {variant} 4.0.",
            f"This work is licensed under a Creative Commons {name} 4.0 International License.",
        ]
        for variant, name in _CREATIVE_COMMONS
    },
    "CC0-1.0": [
        "Dedicated to the public domain under CC0 1.0 Universal.",
        _CC0_PURPOSE,
    ],
    "Unlicense": [
        "This is free and unencumbered software released into the public domain."
    ],
}

# (license identifier, template text) pairs.
STANDARD_TEMPLATES = (
    *((spdx_id, text) for spdx_id, texts in _LICENSE_TEXTS.items() for text in texts),
    *((spdx_id, f"SPDX-License-Identifier: {spdx_id}") for spdx_id in _LICENSE_TEXTS),
    (ALL_RIGHTS_RESERVED, "All rights reserved."),
)
