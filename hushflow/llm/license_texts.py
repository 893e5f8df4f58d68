"""Notices by which works state their licence, and full texts of licences, as published with them.

Words in braces tell a licence from its relatives: they must stand in a passage one after the other, as they are.
"""

import re
from importlib.resources import files

# How notices name each licence.
NAMES = {
    "MIT": ["MIT License"],
    "MIT-0": ["MIT No Attribution License", "MIT-0 License"],
    "Apache-2.0": ["Apache License, Version 2.0", "Apache License 2.0", "Apache 2.0 License"],
    "BSD-2-Clause": ["BSD 2-Clause License", "2-Clause BSD License", "Simplified BSD License"],
    "BSD-3-Clause": ["BSD 3-Clause License", "3-Clause BSD License", "New BSD License"],
    "ISC": ["ISC License"],
    "MPL-1.1": ["Mozilla Public License, version 1.1", "Mozilla Public License 1.1"],
    "MPL-2.0": ["Mozilla Public License, version 2.0", "Mozilla Public License 2.0", "Mozilla Public License, v. 2.0"],
    "EPL-1.0": ["Eclipse Public License, version 1.0", "Eclipse Public License 1.0", "Eclipse Public License v1.0", "Eclipse Public License - v 1.0"],
    "EPL-2.0": ["Eclipse Public License, version 2.0", "Eclipse Public License 2.0", "Eclipse Public License v2.0", "Eclipse Public License - v 2.0"],
    "BSL-1.0": ["Boost Software License, Version 1.0", "Boost Software License 1.0"],
    "Zlib": ["zlib License"],
    "Unlicense": ["Unlicense"],
    "CC0-1.0": ["CC0 1.0", "Creative Commons Zero v1.0", "Creative Commons CC0 1.0"],
    "GFDL-1.3": ["GNU Free Documentation License, Version 1.3"],
}
_GNU = {"GPL": ("General", ["1", "2", "3"]), "LGPL": ("Lesser General", ["2.1", "3"]), "AGPL": ("Affero General", ["3"])}
for _short, (_kind, _versions) in _GNU.items():
    for _v in _versions:
        NAMES[f"{_short}-{_v if '.' in _v else _v + '.0'}"] = [
            f"GNU {_kind} Public License, version {_v}", f"GNU {_kind} Public License v{_v}", f"GNU {_short} version {_v}", f"GNU {_short} v{_v}"]
NAMES["LGPL-2.0"] = ["GNU Library General Public License, version 2"]

NOTICES = {
    "MIT": [
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated documentation files "
        "(the \"Software\"), to deal in the Software without restriction, including without limitation the rights to use, copy, modify, merge, "
        "publish, distribute, sublicense, and/or sell copies of the Software, and to permit persons to whom the Software is furnished to do so, "
        "{subject to the following conditions}:",
    ],
    "Apache-2.0": [
        "Licensed under the {Apache License, Version 2.0} (the \"License\"); you may not use this file except in compliance with the License. "
        "You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0",
    ],
    # the opening that all BSD licences share; their full texts tell which one it is
    "BSD": ["{Redistribution and use in source and binary forms}, with or without modification, are permitted provided that the following conditions are met:"],
    "ISC": [
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted, "
        "{provided that the above copyright notice} and this permission notice appear in all copies.",
    ],
    "MPL-2.0": ["This Source Code Form is subject to the terms of the {Mozilla Public License, v. 2.0}."],
    "EPL-2.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse Public License 2.0}"],
    "EPL-1.0": ["This program and the accompanying materials are made available under the terms of the {Eclipse Public License v1.0}"],
    "BSL-1.0": ["Distributed under the {Boost Software License, Version 1.0}."],
    "Zlib": [
        "This software is provided 'as-is', without any express or implied warranty. In no event will the authors be held liable for any damages "
        "arising from the use of this software. Permission is granted to anyone to use this software for any purpose, including commercial "
        "applications, and to {alter it and redistribute it freely}, subject to the following restrictions:",
    ],
    "Unlicense": ["This is {free and unencumbered software} released into the public domain."],
    "CC0-1.0": ["has {waived all copyright and related or neighboring rights} to this work."],
    "AGPL-3.0": [
        "{GNU AFFERO GENERAL PUBLIC LICENSE Version 3}, 19 November 2007. Copyright (C) 2007 Free Software Foundation, Inc. Everyone is permitted to copy and "
        "distribute verbatim copies of this license document, but changing it is not allowed.",
    ],
    "GFDL-1.3": ["Permission is granted to copy, distribute and/or modify this document under the terms of the {GNU Free Documentation License, Version 1.3}"],
}
for _short, (_kind, _versions) in _GNU.items():
    for _v in _versions:
        for _work in ("program", "library"):
            NOTICES.setdefault(f"{_short}-{_v if '.' in _v else _v + '.0'}", []).append(
                f"This {_work} is free software: you can redistribute it and/or modify it under the terms of the {{GNU {_kind} Public License}} as published "
                f"by the Free Software Foundation, either {{version {_v}}} of the License, or (at your option) any later version.")
            NOTICES[f"{_short}-{_v if '.' in _v else _v + '.0'}"].append(
                f"This {_work} is free software; you can redistribute it and/or modify it under the terms of the {{GNU {_kind} Public License version {_v}}} "
                "as published by the Free Software Foundation.")

# Creative Commons: the elements of each licence, and what its versions are called.
for _code, _title in {"BY": "Attribution", "BY-SA": "Attribution-ShareAlike", "BY-NC": "Attribution-NonCommercial", "BY-ND": "Attribution-NoDerivatives",
                      "BY-NC-SA": "Attribution-NonCommercial-ShareAlike", "BY-NC-ND": "Attribution-NonCommercial-NoDerivatives"}.items():
    for _v, _area in (("4.0", "International"), ("3.0", "Unported")):
        NAMES[f"CC-{_code}-{_v}"] = [f"Creative Commons {_title} {_v}", f"CC {_code} {_v}"]
        NOTICES[f"CC-{_code}-{_v}"] = [f"This work is licensed under a {{Creative Commons {_title} {_v}}} {_area} License."]
    NOTICES[f"CC-{_code}-4.0"].append(
        "By exercising the Licensed Rights (defined below), You accept and agree to be bound by the terms and conditions of this "
        f"{{Creative Commons {_title} 4.0}} International Public License (\"Public License\").")

for _license, _names in NAMES.items():
    NOTICES.setdefault(_license, []).extend(
        [f"{_how} the {{{_n}}}." for _n in _names for _how in ("Licensed under", "Released under", "This work is licensed under")]
        + [f"Licensed under {{{_n}}}." for _n in _names if _license.startswith("CC")] + [f"SPDX-License-Identifier: {{{_license}}}"])

# What each full text must hold as it is.
_TELLING = {
    "MIT": "subject to the following conditions", "ISC": "provided that the above copyright notice", "BSD-2-Clause": "Redistributions in binary form",
    "BSD-3-Clause": "endorse or promote products", "Apache-2.0": "Apache License Version 2.0", "MPL-1.1": "Mozilla Public License Version 1.1",
    "MPL-2.0": "Mozilla Public License Version 2.0", "CC0-1.0": "CC0 1.0 Universal", "Unlicense": "free and unencumbered software",
    "GPL-1.0": "GNU General Public License Version 1", "GPL-2.0": "GNU General Public License Version 2", "GPL-3.0": "GNU General Public License Version 3",
    "LGPL-2.0": "GNU Library General Public License Version 2", "LGPL-2.1": "GNU Lesser General Public License Version 2.1",
    "LGPL-3.0": "GNU Lesser General Public License Version 3", "GFDL-1.3": "GNU Free Documentation License Version 1.3",
}
for _license, _words in _TELLING.items():
    _text = files(__package__).joinpath("licenses", f"{_license}.txt").read_text("utf-8")
    NOTICES[_license].append(re.sub(r"\s+".join(map(re.escape, _words.split())), r"{\g<0>}", _text, count=1, flags=re.IGNORECASE))
