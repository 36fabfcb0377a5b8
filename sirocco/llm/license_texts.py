"""Short licence texts and notices, as projects and pages print them."""

MIT_GRANT = """Permission is hereby granted, free of charge, to any person obtaining a copy of this software and
associated documentation files (the "Software"), to deal in the Software without restriction, including without
limitation the rights to use, copy, modify, merge, publish, distribute, sublicense, and/or sell copies of the Software,
and to permit persons to whom the Software is furnished to do so, subject to the following conditions: The above
copyright notice and this permission notice shall be included in all copies or substantial portions of the Software."""
ISC_GRANT = """Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is
hereby granted, provided that the above copyright notice and this permission notice appear in all copies."""
BSD_GRANT = """Redistribution and use in source and binary forms, with or without modification, are permitted provided
that the following conditions are met:"""
APACHE_NOTICE = """Licensed under the Apache License, Version 2.0 (the "License"); you may not use this file except in
compliance with the License. You may obtain a copy of the License at http://www.apache.org/licenses/LICENSE-2.0"""
GNU_NOTICE = """This program is free software: you can redistribute it and/or modify it under the terms of the GNU
{title} as published by the Free Software Foundation, {versions}."""

#: Name, title and versions of the GNU licences.
GNU_LICENSES = [
    ("GPL", "General Public License", ("1", "2", "3")),
    ("LGPL", "Library General Public License", ("2",)),
    ("LGPL", "Lesser General Public License", ("2.1", "3")),
    ("AGPL", "Affero General Public License", ("3",)),
]
#: Spellings of the conditions that a Creative Commons licence can have.
CC_CONDITIONS = {
    "BY": ["Attribution"],
    "BY-SA": ["Attribution-ShareAlike", "Attribution-Share Alike"],
    "BY-NC": ["Attribution-NonCommercial", "Attribution-Non-Commercial"],
    "BY-ND": ["Attribution-NoDerivatives", "Attribution-NoDerivs", "Attribution-No Derivative Works"],
    "BY-NC-SA": ["Attribution-NonCommercial-ShareAlike", "Attribution-Non-Commercial-Share Alike"],
    "BY-NC-ND": ["Attribution-NonCommercial-NoDerivatives", "Attribution-NonCommercial-NoDerivs",
                 "Attribution-Non-Commercial-No Derivative Works"],
}
CC_VERSIONS = {"1.0": "Generic", "2.0": "Generic", "2.5": "Generic", "3.0": "Unported", "4.0": "International"}


def gnu_templates() -> list[tuple[str, str]]:
    """The notices of each GNU licence: one version or later ones, one version only, and no version."""
    found = []
    for name, title, versions in GNU_LICENSES:
        for version in versions:
            full = f"{name}-{version}" if "." in version else f"{name}-{version}.0"
            later = f"either version {version} of the License, or (at your option) any later version"
            found += [(full, GNU_NOTICE.format(title=title, versions=later)),
                      (full, GNU_NOTICE.format(title=title, versions=f"version {version} of the License")),
                      (full, f"This work is licensed under the GNU {title}, version {version}."),
                      (full, f"Licensed under the GNU {title} v{version}.")]
        found.append((name, f"This work is licensed under the GNU {title}."))
    return found


def cc_templates() -> list[tuple[str, str]]:
    """The notices of each Creative Commons licence with conditions, with and without a version."""
    found = []
    for short, titles in CC_CONDITIONS.items():
        for version, area in CC_VERSIONS.items():
            found.append((f"CC-{short}-{version}", f"Licensed under CC {short} {version}."))
            found += [(f"CC-{short}-{version}", f"This work is licensed under a Creative Commons {title} {version} {area} License.")
                      for title in titles]
        found.append((f"CC-{short}", f"Licensed under CC {short}."))
        found += [(f"CC-{short}", f"This work is licensed under a Creative Commons {title} License.") for title in titles]
    return found


#: Licence name and template text; a licence can have several.
TEMPLATES = [
    ("MIT", MIT_GRANT),
    ("MIT", "Released under the MIT License."),
    ("MIT", "This project is licensed under the terms of the MIT license."),
    ("ISC", ISC_GRANT),
    ("ISC", "Released under the ISC License."),
    ("BSD", BSD_GRANT),
    ("BSD", "Use of this source code is governed by a BSD-style license that can be found in the LICENSE file."),
    ("Apache-2.0", APACHE_NOTICE),
    ("Apache-2.0", "Licensed under the Apache License, Version 2.0."),
    ("Apache-1.1", "Licensed under the Apache Software License, Version 1.1."),
    ("MPL-1.1", 'The contents of this file are subject to the Mozilla Public License Version 1.1 (the "License").'),
    ("MPL-2.0", "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0."),
    ("CC0-1.0", "To the extent possible under law, the author has waived all copyright and related rights to this work."),
    ("Unlicense", "This is free and unencumbered software released into the public domain."),
    *gnu_templates(),
    *cc_templates(),
]
