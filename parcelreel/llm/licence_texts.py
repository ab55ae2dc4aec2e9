"""What the licence classifier learns from: names and wording of licences, and sentences that grant none."""

from __future__ import annotations

#: Names under which a notice refers to each licence family.
NAMES = {
    "MIT": ("MIT License", "MIT license", "MIT", "Expat License", "X11 License"),
    "Apache": ("Apache License, Version 2.0", "Apache License 2.0", "Apache-2.0", "Apache Software License", "Apache License, Version 1.1"),
    "GPL": (
        "GNU General Public License, version 3", "GNU General Public License version 2", "GNU GPL license, version 2 or later",
        "GPL-2.0-only", "GPL-3.0-or-later", "GPL-2.0-or-later WITH Bison-exception-2.2", "GPLv2", "GPLv3",
    ),
    "LGPL": (
        "GNU Lesser General Public License, version 2.1", "GNU Lesser General Public License version 3", "GNU LGPL",
        "LGPL-2.1-or-later", "LGPL-3.0-only", "LGPLv3",
    ),
    "AGPL": ("GNU Affero General Public License, version 3", "GNU Affero General Public License", "GNU AGPL", "AGPL-3.0-or-later", "AGPLv3"),
    "BSD": ("BSD 3-Clause License", "BSD 2-Clause License", "BSD-3-Clause", "BSD-2-Clause", "BSD license", "BSD-style license"),
    "MPL": ("Mozilla Public License, v. 2.0", "Mozilla Public License 2.0", "Mozilla Public License Version 1.1", "MPL-2.0"),
    "EPL": ("Eclipse Public License 2.0", "Eclipse Public License, version 1.0", "Eclipse Public License v2.0", "EPL-2.0"),
    "ISC": ("ISC License", "ISC license", "ISC"),
    "Unlicense": ("Unlicense", "The Unlicense"),
    "CC": (
        "Creative Commons Attribution 4.0 International License", "Creative Commons Attribution-ShareAlike 3.0 License",
        "Creative Commons Attribution-NonCommercial License", "Creative Commons license", "CC BY 4.0", "CC BY-SA 4.0", "CC BY-NC 4.0",
        "CC-BY-4.0", "CC-BY-SA-3.0", "CC0-1.0",
    ),
}
#: Sentences in which notices name a licence.
SENTENCES = (
    "Licensed under the {}.", "Released under the {}.", "SPDX-License-Identifier: {}", "This work is licensed under the {}.",
    "{}", "Use of this source code is governed by a {} that can be found in the file.",
)
#: Others, kept from training to calibrate the probabilities.
HELD_OUT_SENTENCES = ("Distributed under the terms of the {} only.", "License: {}", "The package is available to you under {}, see the file for details.")

#: Wording by which a licence is granted or declared without its name.
TEXTS = {
    "MIT": (
        "Permission is hereby granted, free of charge, to any person obtaining a copy of this software and associated "
        "documentation files (the \"Software\"), to deal in the Software without restriction",
    ),
    "Apache": (
        "You may not use this file except in compliance with the License. You may obtain a copy of the License at "
        "http://www.apache.org/licenses/LICENSE-2.0",
    ),
    "GPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU General Public License "
        "as published by the Free Software Foundation, either version 3 of the License, or (at your option) any later version.",
    ),
    "LGPL": (
        "This library is free software; you can redistribute it and/or modify it under the terms of the GNU Lesser General Public "
        "License as published by the Free Software Foundation",
    ),
    "AGPL": (
        "This program is free software: you can redistribute it and/or modify it under the terms of the GNU Affero General Public "
        "License as published by the Free Software Foundation",
    ),
    "BSD": (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following "
        "conditions are met",
    ),
    "MPL": (
        "This Source Code Form is subject to the terms of the Mozilla Public License, v. 2.0. If a copy of the MPL was not "
        "distributed with this file, You can obtain one at http://mozilla.org/MPL/2.0/.",
    ),
    "EPL": ("This program and the accompanying materials are made available under the terms of the Eclipse Public License 2.0",),
    "ISC": (
        "Permission to use, copy, modify, and/or distribute this software for any purpose with or without fee is hereby granted",
    ),
    "Unlicense": (
        "This is free and unencumbered software released into the public domain.",
    ),
    "all rights reserved": ("All rights reserved.", "Copyright by the authors, all rights reserved."),
}

#: Sentences that have words of licences but grant none.
MENTIONS = (
    "He lost his driving license last week.", "The licensed premises close at midnight.", "A fishing licence costs ten dollars a year.",
    "They talked about the license for a while.", "Permission to enter was refused by the guard.", "The city may license street vendors from June.",
    "Copyright law was the subject of her thesis.", "The Apache helicopter needs a licensed pilot.", "MIT licensed its patent to a start-up.",
    "The general asked for a public hearing on licences.", "Researchers at MIT hold a licence for the reactor.", "The eclipse was public and free to watch.",
    "The commons voted on a creative licence fee.", "Software licences cost the school too much.", "The foundation published a free library of maps.",
    "You may not use the pool without a license.", "A taxi license is required in the city.", "The public house had no license to sell beer.",
)
#: The same, kept from training to calibrate the probabilities.
HELD_OUT_MENTIONS = (
    "She renewed her pilot license in spring.", "The bar lost its licence after the fire.", "Permission was granted to build the bridge.",
    "The software was sold to a public company.", "A general version of the story was published by the city.", "MIT sold the licence to an engine maker.",
    "The Mozilla office has a license for its roof bar.", "Poetic licence explains the second verse.", "Their gun license had expired.",
    "The union wants every plumber licensed.", "An Apache chief signed the public letter.", "The license plate was stolen.",
)
