"""Templates for common license notices, keyed by SPDX identifier."""

from collections.abc import Iterator

# Common names for each license.
_LICENSE_NAMES = {
    "MIT": ["MIT License"],
    "ISC": ["ISC License"],
    "Apache-2.0": ["Apache License, Version 2.0"],
    "BSD-2-Clause": ["BSD 2-Clause License"],
    "BSD-3-Clause": ["BSD 3-Clause License"],
    "MPL-2.0": ["Mozilla Public License, Version 2.0"],
    "GPL-2.0": ["GNU General Public License, version 2", "GNU GPL v2", "GPLv2"],
    "GPL-3.0": ["GNU General Public License, version 3", "GNU GPL v3", "GPLv3"],
    "LGPL-2.1": ["GNU Lesser General Public License, version 2.1"],
    "LGPL-3.0": ["GNU Lesser General Public License, version 3"],
    "AGPL-3.0": ["GNU Affero General Public License, version 3"],
    "CC-BY-4.0": ["Creative Commons Attribution 4.0 International License"],
    "CC-BY-SA-4.0": [
        "Creative Commons Attribution-ShareAlike 4.0 International License"
    ],
    "CC-BY-NC-4.0": [
        "Creative Commons Attribution-NonCommercial 4.0 International License"
    ],
    "CC-BY-ND-4.0": [
        "Creative Commons Attribution-NoDerivatives 4.0 International License"
    ],
    "CC0-1.0": ["CC0 1.0 Universal Public Domain Dedication"],
    "Unlicense": [],
}

# Grant clauses and standard headers, as published by the license stewards.
_MIT = """
    Permission is hereby granted, free of charge, to any person obtaining a copy of this software
    and associated documentation files (the "Software"), to deal in the Software without
    restriction, including without limitation the rights to use, copy, modify, merge, publish,
    distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the
    Software is furnished to do so, subject to the following conditions: The above copyright notice
    and this permission notice shall be included in all copies or substantial portions of the
    Software.
"""
_ISC = """
    Permission to use, copy, modify, and/or distribute this software for any purpose with or without
    fee is hereby granted, provided that the above copyright notice and this permission notice
    appear in all copies.
"""
_APACHE = """
    Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except
    in compliance with the License. You may obtain a copy of the License at
"""
_BSD = """
    Redistribution and use in source and binary forms, with or without modification, are permitted
    provided that the following conditions are met: Redistributions of source code must retain the
    above copyright notice, this list of conditions and the following disclaimer. Redistributions in
    binary form must reproduce the above copyright notice, this list of conditions and the following
    disclaimer in the documentation and/or other materials provided with the distribution.
"""
_BSD_THIRD_CLAUSE = """
    Neither the name of the copyright holder nor the names of its contributors may be used to
    endorse or promote products derived from this software without specific prior written
    permission.
"""
_MPL = """
    This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy
    of the MPL was not distributed with this file, You can obtain one at
"""
_GNU = """
    This program is free software: you can redistribute it and/or modify it under the terms of the
    {} as published by the Free Software Foundation, either {} of the License, or (at your option)
    any later version.
"""
_UNLICENSE = "This is free and unencumbered software released into the public domain."

ALL_RIGHTS_RESERVED = "LicenseRef-All-Rights-Reserved"
"""No license granted. The phrase also precedes many license grants, which take precedence."""


def standard_templates() -> Iterator[tuple[str, str]]:
    """Yield a ``(license_id, text)`` pair for each built-in template."""
    for license_id, names in _LICENSE_NAMES.items():
        yield license_id, f"SPDX-License-Identifier: {license_id}"
        yield license_id, f"Licensed under {license_id}"
        for name in names:
            yield license_id, name
            yield license_id, f"Released under the {name}"
            yield license_id, f"This work is licensed under the {name}"
        if "GPL" in license_id:
            yield license_id, _GNU.format(*names[0].split(", "))
    yield "MIT", _MIT
    yield "ISC", _ISC
    yield "Apache-2.0", _APACHE
    yield "BSD-2-Clause", _BSD
    yield "BSD-3-Clause", _BSD + _BSD_THIRD_CLAUSE
    yield "BSD-3-Clause", _BSD_THIRD_CLAUSE
    yield "MPL-2.0", _MPL
    yield "Unlicense", _UNLICENSE
    yield ALL_RIGHTS_RESERVED, "All rights reserved."
