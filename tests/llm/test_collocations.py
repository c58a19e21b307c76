import random
import re
from collections import Counter

from ipmlens.llm.collocations import mine_phrases


def expected(rows, longest, min_count, top):
    counts, totals = {}, Counter()
    for lang, text in rows:
        lang = "und" if lang is None else lang
        low = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", low):
            words = re.findall(r"[^\x20\x09]+", piece)
            totals[lang] += len(words)
            for k in range(1, longest + 1):
                for i in range(len(words) - k + 1):
                    counts.setdefault(lang, Counter())[tuple(words[i:i + k])] += 1
    out = []
    for lang, f in counts.items():
        frequent = {p: a for p, a in f.items() if len(p) > 1 and a >= min_count}
        found = []
        for p, a in frequent.items():
            if any(len(q) > len(p) and 100 * b >= 50 * a and any(q[o:o + len(p)] == p for o in range(len(q) - len(p) + 1))
                   for q, b in frequent.items()):
                continue
            score, _, left, right = min((10**6 * a * a // (f[p[:k]] * f[p[k:]]), k, f[p[:k]], f[p[k:]]) for k in range(1, len(p)))
            found.append((-score, -a, " ".join(p).encode(), left, right))
        for rank, (s, a, p, left, right) in enumerate(sorted(found)[:top], 1):
            out.append((lang, rank, p.decode(), -a, left, right, totals[lang], -s))
    return sorted(out)


def test_equals_brute_force(spark):
    rng = random.Random(2)
    words = ["the", "THE", "of", "ñandú", "Ñ", "a", "b", "x-y", "é"]
    glue = [" ", " ", " ", "  ", "\t", ". ", ",", "\n", "!", " ; ,"]
    rows = [(rng.choice(["en", "es", None, ""]), "".join(rng.choice(words) + rng.choice(glue) for _ in range(rng.randrange(60))))
            for _ in range(120)]
    rows += [("en", None), ("en", ""), ("de", " .,"), ("en", "new york city " * 30), ("en", "new york city. " * 3), rows[0], rows[0]]
    docs = spark.createDataFrame([(*r, 1) for r in rows], "lang string, text string, w1 int").repartition(5)
    for longest, top in ((3, 2000), (4, 7), (2, 50)):
        got = sorted(map(tuple, mine_phrases(docs, longest=longest, min_count=4, top=top).collect()))
        assert got == expected(rows, longest, 4, top)
    assert any(r[2] == "new york city" for r in expected(rows, 3, 4, 2000))


def test_words_that_name_a_language_are_counted_in_their_own(spark):
    rows = [("en", "go de here " * 6), ("de", "los en da " * 5), ("de", "und so " * 5), (None, "de so " * 7)]
    docs = spark.createDataFrame(rows, "lang string, text string")
    assert sorted(map(tuple, mine_phrases(docs, min_count=4).collect())) == expected(rows, 3, 4, 2000)


def test_no_words_give_no_phrases(spark):
    docs = spark.createDataFrame([("en", None), (None, ",")], "lang string, text string")
    assert mine_phrases(docs).collect() == []
    assert mine_phrases(docs.limit(0)).collect() == []
