"""Notices of common licences, with the phrase that a match must contain."""

# Names of licences: a document that holds one has the label, whatever else it says.
PHRASES = {
    "mit license": "mit",
    "apache license": "apache",
    "general public license": "gpl",
}

# Creative Commons licences: the code in their short names and links, and their full names.
CREATIVE_COMMONS = {
    "by": "Attribution",
    "by-sa": "Attribution-ShareAlike",
    "by-nd": "Attribution-NoDerivatives",
    "by-nc": "Attribution-NonCommercial",
    "by-nc-sa": "Attribution-NonCommercial-ShareAlike",
    "by-nc-nd": "Attribution-NonCommercial-NoDerivatives",
}


def _creative_commons():
    for code, name in CREATIVE_COMMONS.items():
        words = code.replace("-", " ")
        # "cc by" alone may be about a letter's copies
        for after in (" 4 0", " 3 0", " 2 5", " 2 0", " 1 0", " license") if code == "by" else ("",):
            yield f"cc-{code}", f"cc {words}{after}", f"Licensed under CC {code}{after or ' 4.0'}."
        yield (f"cc-{code}", f"creative commons {name.replace('-', ' ').lower()}",
               f"This work is licensed under a Creative Commons {name} 4.0 International License.")
        yield f"cc-{code}", f"creativecommons org licenses {words}", f"https://creativecommons.org/licenses/{code}/4.0/"
    yield "cc0", "cc0 1 0", "Licensed under CC0 1.0 Universal."
    yield "cc0", "creativecommons org publicdomain zero", "https://creativecommons.org/publicdomain/zero/1.0/"


# label, phrase that must be there, and the wording that files usually quote
TEMPLATES = (
    ("apache-2.0", "apache license version 2 0", "Licensed under the Apache License, Version 2.0 (the License); you may not use this file "
     "except in compliance with the License. Unless required by applicable law or agreed to in writing, software distributed under the "
     "License is distributed on an AS IS BASIS, WITHOUT WARRANTIES OR CONDITIONS OF ANY KIND, either express or implied."),
    ("mit-text", "permission is hereby granted free of charge", "Permission is hereby granted, free of charge, to any person obtaining a copy of this "
     "software and associated documentation files (the Software), to deal in the Software without restriction, including without "
     "limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software"),
    ("mit-notice", "under the mit license", "This project is released under the MIT License. Licensed under the MIT License."),
    ("gpl-notice", "gnu general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General "
     "Public License as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version."),
    ("bsd", "redistribution and use in source and binary forms", "Redistribution and use in source and binary forms, with or without modification, "
     "are permitted provided that the following conditions are met: Redistributions of source code must retain the above copyright notice"),
    ("mpl-2.0", "mozilla public license", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL "
     "was not distributed with this file, You can obtain one at"),
    ("isc", "permission to use copy modify and", "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee "
     "is hereby granted, provided that the above copyright notice and this permission notice appear in all copies."),
    ("lgpl-notice", "gnu lesser general public license", "This library is free software; you can redistribute it and/or modify it under the terms of the "
     "GNU Lesser General Public License as published by the Free Software Foundation"),
    ("agpl-notice", "gnu affero general public license", "This program is free software: you can redistribute it and/or modify it under the terms of the "
     "GNU Affero General Public License as published by the Free Software Foundation"),
    ("epl-2.0", "eclipse public license 2 0", "This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0"),
    ("boost-1.0", "boost software license", "Distributed under the Boost Software License, Version 1.0."),
    ("zlib", "in no event will the authors be held liable", "This software is provided as-is, without any express or implied warranty. In no event will the "
     "authors be held liable for any damages arising from the use of this software."),
    ("unlicense", "free and unencumbered software", "This is free and unencumbered software released into the public domain."),
    ("all-rights-reserved", "all rights reserved", "Copyright. All rights reserved."),
    *_creative_commons(),
)
