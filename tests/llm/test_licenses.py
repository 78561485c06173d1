from tickloom.llm.licenses import SENTENCES, find_licenses


def test_rules(spark):
    grant, notice = SENTENCES["mit-grant"][0], SENTENCES["mit-notice"][0]
    wrapped = grant.replace(" to any ", "\nto any ").replace(" merge ", "\nmerge ")
    rows = [(1, "A title\nReleased under the MIT License.\nMore text."),
            (2, f"Intro text.\n\n{wrapped}:\n\n{notice.title()}."), (3, f"{notice}.\n\n{grant}."),
            (4, "Licensed under the Apache License, Version 2.0. All rights reserved."),
            (5, "We like the MIT license a lot."), (6, None), (7, ""), (None, "Licensed under CC BY-NC 4.0."),
            (4, "Licensed under the Apache License, Version 2.0. All rights reserved.")]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "doc_id long, text string, sentences int")
    found = sorted(((r.doc_id or 0, r.licenses) for r in find_licenses(docs).collect()))
    both = (4, ["Apache-2.0", "all-rights-reserved"])
    assert found == [(0, ["CC-BY-NC-4.0"]), (1, ["MIT"]), (2, ["MIT"]), (3, []), both, both]
    assert find_licenses(docs.limit(0)).count() == 0


def test_own_rules(spark):
    docs = spark.createDataFrame([(1, "First part. Anything. Second part!")], "doc_id long, text string")
    found = find_licenses(docs, {"a": ["first part"], "b": ["second part"]}, {"own": [["a", "b"]], "no": [["b", "a"]]})
    assert found.first().licenses == ["own"]


# The notices that the licences ask to be put at the head of a work.
NOTICES = {
    "Apache-2.0": """Licensed under the Apache License, Version 2.0 (the "License");
you may not use this file except in compliance with the License.
You may obtain a copy of the License at

    http://www.apache.org/licenses/LICENSE-2.0
""",
    "GPL-3.0-or-later": """This program is free software: you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation, either version 3 of the License, or
(at your option) any later version.
""",
    "GPL-2.0-or-later": """This program is free software; you can redistribute it and/or modify
it under the terms of the GNU General Public License as published by
the Free Software Foundation; either version 2 of the License, or
(at your option) any later version.
""",
    "MIT": """Permission is hereby granted, free of charge, to any person obtaining a copy
of this software and associated documentation files (the "Software"), to deal
in the Software without restriction, including without limitation the rights
to use, copy, modify, merge, publish, distribute, sublicense, and/or sell
copies of the Software, and to permit persons to whom the Software is
furnished to do so, subject to the following conditions:

The above copyright notice and this permission notice shall be included in all
copies or substantial portions of the Software.
""",
    "BSD-3-Clause": """Redistribution and use in source and binary forms, with or without
modification, are permitted provided that the following conditions are met:

1. Redistributions of source code must retain the above copyright notice, this
   list of conditions and the following disclaimer.

2. Redistributions in binary form must reproduce the above copyright notice,
   this list of conditions and the following disclaimer in the documentation
   and/or other materials provided with the distribution.

3. Neither the name of the copyright holder nor the names of its
   contributors may be used to endorse or promote products derived from
   this software without specific prior written permission.
""",
    "MPL-2.0": """This Source Code Form is subject to the terms of the Mozilla Public
License, v. 2.0. If a copy of the MPL was not distributed with this
file, You can obtain one at https://mozilla.org/MPL/2.0/.
""",
    "ISC": "// SPDX-License-Identifier: ISC\nint main() {}",
}


def test_official_notices(spark):
    names = list(NOTICES)
    texts = [NOTICES[n] for n in names] + ["\n".join(f" * {line}" for line in NOTICES[n].splitlines()) for n in names]
    texts.append("All rights reserved\n" + NOTICES["GPL-3.0-or-later"])
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    found = {r.doc_id: r.licenses for r in find_licenses(docs).collect()}
    assert [found.get(i) for i in range(len(names))] == [[n] for n in names]
    assert [found.get(len(names) + i) for i, n in enumerate(names) if n not in ("MIT", "BSD-3-Clause")] == \
        [[n] for n in names if n not in ("MIT", "BSD-3-Clause")]
    assert found[len(texts) - 1] == ["GPL-3.0-or-later", "all-rights-reserved"]
