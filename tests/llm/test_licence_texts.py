"""Licence files as they are shipped, names in licence sentences, and SPDX lines."""

import os

import pytest

from tillroll.llm import licences

#: Where many Linux systems keep the full texts.
FOLDER = "/usr/share/common-licenses"
FILES = {
    "Apache-2.0": "Apache-2.0", "BSD": "BSD-3-Clause", "CC0-1.0": "CC0-1.0", "GPL-2": "GPL-2.0-only", "GPL-3": "GPL-3.0-only",
    "LGPL-2.1": "LGPL-2.1-only", "LGPL-3": "LGPL-3.0-only", "MPL-2.0": "MPL-2.0",
}


def _found(spark, texts):
    rows = spark.createDataFrame(list(texts.items()), "name string, text string")
    return {r["name"]: r["licences"] for r in licences.with_licences(rows).collect()}


@pytest.mark.skipif(not os.path.isdir(FOLDER), reason="no licence texts on this system")
def test_full_texts(spark):
    texts = {}
    for name in filter(lambda n: os.path.exists(f"{FOLDER}/{n}"), FILES):
        with open(f"{FOLDER}/{name}", encoding="utf-8") as text:
            texts[name] = text.read()
    assert _found(spark, texts) == {name: [FILES[name]] for name in texts}


def test_names_in_sentences_and_spdx_lines(spark):
    # A made-up company.
    bsd = (
        "Redistribution and use in source and binary forms, with or without modification, are permitted provided that the following conditions are met:\n"
        "* Redistributions of source code must retain the above copyright notice, this list of conditions and the following disclaimer.\n"
        "* Redistributions in binary form must reproduce the above copyright notice, this list of conditions and the following disclaimer in the "
        "documentation and/or other materials provided with the distribution.\n"
        "* Neither the name of Example Works Inc. nor the names of its\n  contributors may be used to endorse or promote products derived from this "
        "software without specific prior written permission.\n"
    )
    texts = {"bsd": bsd, "mit": "// SPDX-License-Identifier: MIT\nint x;", "later": "# SPDX-License-Identifier: GPL-2.0-only", "other": "SPDX-License-Identifier: MIT-Modern"}
    assert _found(spark, texts) == {"bsd": ["BSD-3-Clause"], "mit": ["MIT"], "later": ["GPL-2.0-only"]}
