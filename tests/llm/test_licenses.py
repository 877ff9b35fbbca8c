"""Licence notices against a direct comparison of word pairs."""

from __future__ import annotations

import random
import re

from tripyard.llm import licenses


def split(text):
    return re.findall(r"[0-9a-z\x80-\U0010ffff]+", text.lower())


def pairs(text):
    words = split(text)
    return set(zip(words, words[1:])) or {tuple(words)} - {()}


def direct(text):
    best = {}
    text = text or ""
    words = split(text)
    passages = [pairs(passage) for passage in text.split("\n") + re.split(r"(?<=\n)\n", text)]
    for name, template in licenses.TEMPLATES:
        other, width = pairs(template), len(split(template))
        for own in passages + [pairs(" ".join(words[k : k + width])) for k in range(max(1, len(words) - 1))]:
            dice = 2 * len(own & other) / (len(own) + len(other))
            if dice >= licenses.THRESHOLD:
                best[name] = max(best.get(name, 0), dice)
    return best


def test_equals_direct_comparison(spark, documents):
    rng = random.Random(9)
    texts = [None, "", "\n\n", "no license here", "MIT"]
    for _ in range(150):
        parts = []
        for _ in range(rng.randrange(1, 5)):
            words = rng.choice(licenses.TEMPLATES)[1].split(" ")
            for _ in range(rng.randrange(3)):
                words[rng.randrange(len(words))] = rng.choice(["x", "Licensed", "été\n"])
            parts.append(" ".join(words))
        texts.append(rng.choice(["\n", "\n\n", " "]).join(parts))
    rows = [*enumerate(texts), (7, texts[7]), (None, texts[8])]
    got = licenses.scan(documents(rows), ["doc_id", "text"]).collect()
    assert len(got) == len(rows) and sum(len(r.licenses) for r in got) > 50
    for r in got:
        assert {x.license: round(x.dice, 9) for x in r.licenses} == {k: round(v, 9) for k, v in direct(r.row.text).items()}, r.row.text
    assert licenses.scan(documents([]), ["doc_id"]).count() == 0


def test_finds_licences_within_longer_texts(spark, documents):
    texts = {
        "MIT": "Copyright 2020 A. Writer. Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files "
        "(the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, "
        "and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:\n\nThe above copyright notice "
        "and this permission notice shall be included in all\ncopies or substantial portions of the Software.\n\nTHE SOFTWARE IS PROVIDED AS IS",
        "GPL-3.0": "# A tool.\n# This program is free software: you can redistribute it and/or modify\n# it under the terms of the GNU General Public License as published by\n"
        "# the Free Software Foundation, either version 3 of the License, or\n# (at your option) any later version.\n# It comes without any warranty.\nimport os",
        "Apache-2.0": "We wrote this tool in spring and it is licensed under the Apache License, Version 2.0, as are all of our other tools and their many examples.",
    }
    got = {r.row.doc_id: r.licenses for r in licenses.scan(documents(list(enumerate(texts.values()))), ["doc_id"]).collect()}
    assert [max(got[k], key=lambda x: x.dice).license for k in range(len(texts))] == list(texts)
