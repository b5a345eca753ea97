"""The text operators on small tables that the tests build.

Every text, name, address and secret here is made up for the test.
"""

import hashlib
import os
import re

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from floodlake.llm import archives, exact_dedup, extraction, licences, mixing, pieces, quality, rules, similarity, surrogates

WORDS = [f"{a}{b}{c}" for a in "bdfgk" for b in "aeiou" for c in "lmnrst"]


def prose(seed, n):
    return " ".join(np.random.default_rng(seed).choice(WORDS, n))


def docs(spark, texts):
    """Documents with odd extra columns, whose names the operators use themselves."""
    rows = [(i, t, f"s{i % 3}" if i % 7 else None, 1.5, "x") for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, score double, id string").repartition(3)


def by_id(df, key="doc_id"):
    return {r[key]: r for r in df.collect()}


ODD = [None, "", " \n\t ", "word", "Word  word word", "x" * 50_000, "a b " * 20_000]


def test_licence_notices_tags_and_expressions(spark):
    texts = [
        "Licensed under the Apache License, Version 2.0. The MIT license; the MIT-License.",
        "// SPDX-License-Identifier: MIT OR (GPL-2.0-only WITH Classpath-exception-2.0) then prose",
        "committed to mit licenses and xcc by",
        "Free under CC BY-NC 4.0.",
        "Permission is hereby granted, free of charge, to any person obtaining a copy of it",
        "Redistribution and use in source and binary forms, with or without modification",
        *ODD,
    ]
    got = by_id(licences.scan_licences(docs(spark, texts)))
    assert len(got) == len(texts)
    assert (got[0].n_base, got[0].first_word, got[0].last_word, got[0].base_labels) == (3, 3, 12, "apache,mit")
    assert got[0].labels == "apache,apache-2.0,mit" and got[0].n_words == 14
    assert got[1].labels == "gpl-2.0-only,mit" and got[1].base_labels == "" and got[1].score == 1.0
    assert (got[2].n_base, got[2].first_word, got[2].labels, got[2].score) == (0, None, "", 0.0)
    assert got[3].labels == "cc-by,cc-by-nc" and got[3].score == 0.2
    assert [(got[i].labels, got[i].base_labels, got[i].score) for i in (4, 5)] == [("mit", "", 1.0), ("bsd", "", 1.0)]


def test_licence_expressions():
    assert licences.to_postfix("a or b and c with d") == ["a", "b", "c", "d", "with", "and", "or"]
    assert licences.evaluate("mit and gpl-3.0") == ({"mit", "gpl-3.0"}, 0.4)
    assert licences.evaluate("(mit or gpl-3.0) and apache-2.0")[1] == 1.0
    for broken in ("", "mit or", "or mit", "(mit", "mit)", "mit gpl", "()"):
        with pytest.raises(ValueError):
            licences.to_postfix(broken)


def test_long_licence_expressions_are_read_whole():
    names = [f"licence-{i}" for i in range(5000)]
    for joined in (" AND ".join(names), f"({' OR '.join(names)})", " OR (".join(names[:400]) + ")" * 399):
        expressions, found, scores = licences.tag_expressions(f"SPDX-License-Identifier: {joined} then prose")
        assert found == set(re.findall(r"licence-\d+", joined))
        assert len(expressions) == len(scores) == 1
    for text, part in {"MIT. Then": "MIT", "(MIT OR X) y": "( MIT OR X )", "MIT OR (X": "MIT", "MIT OR and.": "MIT", "or MIT": "", ")": ""}.items():
        assert licences.leading_expression(text) == part


def test_pieces_give_every_text_back_and_the_best_score(spark):
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    texts = ["The quick  brown fox\n\n jumps.", "Größe 日本語 🙂 ▁marker", *ODD]
    decoded = by_id(pieces.decode_pieces(pieces.encode_pieces(docs(spark, texts), vocabulary), vocabulary))
    assert {i: r.decoded for i, r in decoded.items()} == {i: t or "" for i, t in enumerate(texts)}

    plain = {p: i for i, p in enumerate(vocabulary.pieces) if p and i not in set(vocabulary.byte_ids.tolist())}
    for word in (b" international", b" qzxkj", " Größe".encode()):
        best = [0.0] + [-np.inf] * len(word)
        for end in range(1, len(word) + 1):
            best[end] = best[end - 1] + vocabulary.byte_score
            for start in range(end):
                if word[start:end] in plain:
                    best[end] = max(best[end], best[start] + vocabulary.scores[plain[word[start:end]]])
        ids, _ = pieces.best_splits(vocabulary, [word])
        score = sum(vocabulary.byte_score if i in vocabulary.byte_ids else vocabulary.scores[i] for i in ids)
        assert score == pytest.approx(best[-1], abs=1e-3)


def test_long_texts_without_spaces_are_cut_where_no_piece_reaches_across():
    vocabulary = pieces.load_vocabulary(os.path.join(os.environ["TOKENIZER_DIR"], "piece_bpe_32k.model"))
    rng = np.random.default_rng(5)
    text = "".join(rng.choice(list("日本語の文章は空白なしで書く猫犬鳥ab"), 600)).encode()
    for chunk in (text, b"x" * 700, b" " + text):
        parts = pieces.exact_parts(vocabulary, chunk)
        assert b"".join(parts) == chunk
        whole, _ = pieces.best_splits(vocabulary, [chunk])
        cut = np.concatenate([pieces.best_splits(vocabulary, [part])[0] for part in parts])
        score = lambda ids: sum(vocabulary.byte_score if i in vocabulary.byte_ids else vocabulary.scores[i] for i in ids)
        assert score(cut) == pytest.approx(score(whole), rel=1e-5)
    assert len(pieces.exact_parts(vocabulary, text)) > 100


def test_documents_are_encoded_and_decoded(spark, scratch_dir):
    texts = ["The quick  brown fox\n\n jumps.", "Größe 日本語 🙂 ▁marker", *ODD]
    docs(spark, texts).write.parquet(os.path.join(scratch_dir, "documents.parquet"))
    got = by_id(pieces.document_pieces(spark, scratch_dir))
    assert {i: r.decoded for i, r in got.items()} == {i: t or "" for i, t in enumerate(texts)}
    assert all(r.n_pieces == len(r.pieces) for r in got.values())


def test_quality_on_held_out_documents(spark):
    good = [prose(i, 80) for i in range(150)]
    bad = [" ".join(w + "###" for w in prose(i, 80).split()) for i in range(150)]
    table = docs(spark, good + bad + ODD)
    labels = spark.createDataFrame([(i, int(i < 150)) for i in range(300)] + [(None, 1), (3, None)], "doc_id long, quality int")
    model = quality.fit_quality(table, labels.where("doc_id % 3 > 0 or doc_id is null"))
    scores = {i: r.score for i, r in by_id(quality.score_quality(table, model)).items()}
    assert len(scores) == 300 + len(ODD) and all(0 <= s <= 1 for s in scores.values())
    assert all((scores[i] >= 0.7) == (i < 150) for i in range(0, 300, 3))
    kept = quality.keep_scored(table.limit(0), model, 0.5)
    assert kept.columns == table.columns and kept.count() == 0


def test_quality_without_labels_of_both_kinds(spark):
    table = docs(spark, ["a b", None])
    model = quality.fit_quality(table, spark.createDataFrame([(0, 1)], "doc_id long, quality int"))
    assert [r.score for r in quality.score_quality(table, model).collect()] == pytest.approx([2 / 3] * 2)


def test_exact_duplicates_against_a_dictionary(spark):
    texts = ["a b", "a  b", "a\t\nb", "A b", " a b", None, "", "a b ", "a b", *ODD, *ODD]
    got = by_id(exact_dedup.exact_duplicates(docs(spark, texts)))
    groups = {}
    for i, text in enumerate(texts):
        groups.setdefault(re.sub(r"[\x20\x09-\x0D]+", " ", text or ""), []).append(i)
    for text, ids in groups.items():
        for i in ids:
            sha = hashlib.sha256(text.encode()).hexdigest()
            assert tuple(got[i]) == (i, ids[0], len(ids), i == ids[0], sha)


def test_mix_meets_targets_and_ignores_partitions(spark):
    # Without the last odd text: no mix can come near a target that one document dwarfs.
    texts = [prose(i, 5 + i * 7 % 60) for i in range(400)] + ODD[:-1]
    table = docs(spark, texts)
    mix = mixing.mix_sources(table).join(table.select("doc_id", "source"), "doc_id").toPandas()
    assert len(mix) == len(texts) and mix["copies"].between(0, 2).all()
    mix["taken"] = mix["copies"] * mix["size"]
    each = mix.groupby("source", dropna=False).agg(size=("size", "sum"), target=("target", "first"), taken=("taken", "sum"))
    assert each["target"].sum() == pytest.approx(1.5 * each["size"].sum())
    assert (each["target"] <= 2 * each["size"] + 1e-6).all()
    assert ((each["taken"] - each["target"]).abs() <= 2 + 0.01 * each["target"]).all()
    again = {r.doc_id: r.copies for r in mixing.mix_sources(table.repartition(7)).collect()}
    assert again == dict(zip(mix["doc_id"], mix["copies"], strict=True))
    assert mixing.mix_sources(table.limit(0)).count() == 0


def test_flight_keeps_documents_and_words():
    rng = np.random.default_rng(1)
    size, chance = rng.integers(1, 900, 300).astype(float), np.full(300, 0.37)
    p = mixing.settle(size, chance, rng)
    assert ((p > 1e-6) & (p < 1 - 1e-6)).sum() <= 2
    assert p.sum() == pytest.approx(chance.sum()) and p @ size == pytest.approx(chance @ size)


def shingles(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_near_duplicates_against_all_pairs(spark):
    texts = list(ODD)
    for group in range(12):
        base = prose(group, 60 + 20 * group).split()
        for copy in range(5):
            rng = np.random.default_rng(100 * group + copy)
            words = list(base)
            for place in rng.choice(len(words), copy, replace=False):
                words[place] = "changed"
            texts.append(" ".join(words))
    texts += ["One two THREE", "one two three", "one two three four five", "one two three four five six"]
    sets = [shingles(t) for t in texts]
    parent = list(range(len(texts)))

    def root(i):
        return i if parent[i] == i else root(parent[i])

    for i in range(len(texts)):
        for j in range(i):
            if sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j]):
                low, high = sorted((root(i), root(j)))
                parent[high] = low
    got = by_id(similarity.near_duplicates(docs(spark, texts)))
    assert {i: tuple(r) for i, r in got.items()} == {i: (i, len(s), root(i)) for i, s in enumerate(sets)}


PAGE = """<!DOCTYPE html><html><head><title>Page</title><style>p{}</style></head><body><header>Site name</header>
<nav><a href=/>Home</a></nav><div class="cookie-notice">We use cookies on this site.</div>
<article><header><h1>A &amp; B</h1></header><p>First <b>bold</b>er
 line<br>goes on.<p>Short.<div class="ad"><p>Buy this now, all of you.</p></div><ul><li>One<li>Two</ul>
<section id="comments"><p>I read this article and liked it very much.</p></section></article>
<aside>More stories</aside><footer>&copy; nobody</footer><script>var t = "</p>";"""


def test_main_text_of_pages(spark):
    unmarked = "<div class=menu><a>x</a></div><p>" + prose(1, 40) + "</p><p>" + prose(2, 50) + "</p><div id=footer>end</div>"
    rows = [(0, PAGE, "u"), (1, unmarked, None), (2, None, None), (3, "", None), (4, "<", None), (5, "<p" * 20_000, None)]
    got = by_id(extraction.extract_text(spark.createDataFrame(rows, "page_id long, html string, text string")), "page_id")
    assert got[0].text == "A & B\n\nFirst bolder line goes on.\n\nShort.\n\nOne\n\nTwo"
    assert got[1].text == prose(1, 40) + "\n\n" + prose(2, 50)
    assert [got[i].text for i in (2, 3, 4, 5)] == ["", "", "", ""]


def test_main_text_despite_misleading_tags_and_names():
    long, text = prose(3, 70), f"<h1>{prose(4, 4)}</h1><p>{prose(3, 70)}</p><p>{prose(5, 2)}</p><p>{prose(6, 45)}</p>"
    whole = "\n\n".join([prose(4, 4), long, prose(5, 2), prose(6, 45)])
    teaser = "<article><a href=/next>Read the next story</a></article>"
    end = '<div class="ad">Buy this now, all of you.</div><footer>end</footer>'
    pages = [
        f"<nav><a href=/>Home</a></nav><div><div>{text}</div></div>{teaser}{end}",
        f'<div class="content-sidebar-wrap">{text}</div>{end}',
        f'<article class="post tag-search">{text}{end}</article>',
        f"<form>{text}{end}</form>",
    ]
    tree = extraction.train()
    assert [extraction.main_text(page, tree) for page in pages] == [whole] * len(pages)
    widgets = "".join(f'<div class="text-widget"><p>{long}</p></div>' for _ in range(12))
    assert extraction.main_text(widgets + end, tree) == "\n\n".join([long] * 12)


def test_main_text_keeps_all_but_what_stands_beside_it():
    # All pages here are made up for the test.
    tree = extraction.train()
    text, long = prose(7, 60), prose(8, 90)
    pages = {
        f"<h1>One two</h1><video-player></video-player><title-bar>x</title-bar><p>{text}</p>": ["One two", "x", text],
        f'<article><h1>One two</h1><p>{text}</p><div id="comments">' + f"<p>{long}</p>" * 5 + "</div></article>": ["One two", text],
        f'<article><h1>One two</h1><p>{text}</p></article><div class="comment-list"><p>{long}</p></div>': ["One two", text],
        f'<div class="left-sidebar"><p>{long}</p></div><h1>One two</h1><p>{text}</p>': ["One two", text],
        f'<article class="post comments-open"><h1>One two</h1><p>{text}</p></article>': ["One two", text],
        f'<div class="comments"><h1>One two</h1><p>{text}</p></div>': ["One two", text],
        f"<h1>One two</h1><p>{text}</p>" + "<div><a href=/x><h3>Another story to read</h3></a></div>" * 3: ["One two", text],
        f"<a href=/x>Home<div><h1>One two</h1><p>{text}</p></div>": ["One two", text],
        "<nav><a href=/>Home</a></nav><h1>One two</h1><p>Closed today.</p><footer><a href=/>End</a></footer>": ["One two", "Closed today."],
        "<p>Closed today.</p>": ["Closed today."],
        f"<article><p>{text}</p><h2>See also</h2><p><a href=/x>Another story to read</a></p></article>": [text, "See also", "Another story to read"],
    }
    for page, blocks in pages.items():
        assert extraction.main_text(page, tree) == "\n\n".join(blocks), page


def test_surrogates_keep_kind_form_and_identity(spark):
    first = "Mrs. Anna Miller, jo.22@mail3.example.com, +1 (202) 555-0143, 4111 1111 1111 1111, 10.20.30.40"
    texts = [first, "again jo.22@mail3.example.com and password=abcdef123456", "no 1.2.3 data, 12345 only", *ODD]
    got = by_id(surrogates.replace_personal_data(docs(spark, texts), "key"))
    new = got[0].text
    assert all(part not in new for part in ("Miller", "jo.22", "555-0143", "4111 1111", "10.20.30.40"))
    form = r"Mrs\. (\w+) [A-Z][a-z]{5}, ([a-z]{2}\.\d\d@[a-z]{4}\d\.[a-z]{7}\.com), \+1 \(\d{3}\) \d{3}-\d{4}, ([\d ]{19}), ([\d.]+)"
    name, mail, card, ip = re.fullmatch(form, new).groups()
    assert name in surrogates.GIVEN_NAMES["female", "latin"] and mail in got[1].text
    digits = [int(c) for c in card if c != " "][::-1]
    assert sum(d if i % 2 == 0 else sum(divmod(2 * d, 10)) for i, d in enumerate(digits)) % 10 == 0
    assert all(0 <= int(x) <= 255 for x in ip.split("."))
    assert got[0].n_entities == 5 and got[0].distinct and "password=" in got[1].text and "abcdef123456" not in got[1].text
    assert [got[i].text for i in range(2, len(texts))] == texts[2:]


def test_surrogates_cover_whole_names_and_later_mentions(spark):
    # All people here are made up for the test.
    texts = [
        "Mrs Anna Maria Smith came.", "Mr Jean-Pierre Dupont came.", "Mr O'Brien came.", "Herr Dr. Ludwig van McDonald came.",
        "Mr Peter Jones left. Peter Jones and Jones's dog met Peter; Jonestown and jo@jones.example.com did not.",
        "Mr J. R. Miller's son, Miller junior", "Mr " + "Smith " * 20_000,
    ]
    got = by_id(surrogates.replace_personal_data(docs(spark, texts), "key"))
    word = r"[A-Z][a-z]+"
    forms = [rf"Mrs {word} {word} {word} came\.", rf"Mr {word}-{word} {word} came\.", r"Mr [A-Z]'[A-Z][a-z]{4} came\.", rf"Herr Dr\. {word} van [A-Z][a-z][A-Z][a-z]{{5}} came\."]
    assert all(re.fullmatch(form, got[i].text) for i, form in enumerate(forms))
    for i, names in enumerate(["Anna Maria Smith", "Jean Pierre Dupont", "O'Brien", "Ludwig McDonald", "Peter", "Miller", "Smith"]):
        assert not any(name in got[i].text for name in names.split()), i
    given, family = re.match(rf"Mr ({word}) ({word}) left", got[4].text).groups()
    assert got[4].text.startswith(f"Mr {given} {family} left. {given} {family} and {family}'s dog met {given}; Jonestown and ")
    assert (got[4].n_entities, got[4].n_values, got[4].distinct) == (5, 5, True)
    assert re.fullmatch(rf"Mr [A-Z]\. [A-Z]\. ({word})'s son, \1 junior", got[5].text)


def test_surrogates_of_numbers_addresses_and_untitled_people(spark):
    # All people, numbers and addresses here are made up for the test.
    texts = [
        "Call 202-555-0143 or 202.555.0144.", "Number 123-45-6789 on file.", "Card 3782 822463 10005 or 378282246310005.",
        "Pay to DE89 3704 0044 0532 0130 00 or GB82WEST12345698765432.", "From 2001:db8:0:1:2:3:4:5 to fe80::1.",
        "Yesterday Barbara Miller met Robert O'Brien; Miller left.", "Mrs Wilhelmina Carter, Mrs Ruth Carter and Mr Bruno Carter: Ruth smiled.",
    ]
    kept = [
        "Our Sr. Vice President spoke. The Vice President and the President left.", "I drink Dr Pepper.", "Use version 1.2.3.4 or v1.2.3.4.",
        "std::vector and a::b at 12:30:45", "Victoria Station, 2020-10-12, 1-2-3", "Anna came.", "Part AB12 is out of stock",
        "Order 4111111111111112, part AB12 CDEF 3456 GHIJ",
    ]
    got = by_id(surrogates.replace_personal_data(docs(spark, texts + kept), "key"))
    new = [got[i].text for i in range(len(texts))]
    assert [got[len(texts) + i].text for i in range(len(kept))] == kept
    assert all(got[i].distinct for i in range(len(texts)))
    assert re.fullmatch(r"Call \d{3}-\d{3}-\d{4} or \d{3}\.\d{3}\.\d{4}\.", new[0]) and "0143" not in new[0] and "0144" not in new[0]
    assert re.fullmatch(r"Number \d{3}-\d\d-\d{4} on file\.", new[1]) and "6789" not in new[1]
    assert re.fullmatch(r"Card 37\d\d \d{6} \d{5} or 37\d{13}\.", new[2]) and "822463" not in new[2]
    accounts = re.fullmatch(r"Pay to (DE\d\d(?: \d{4}){4} \d\d) or (GB\d\d[A-Z]{4}\d{14})\.", new[3]).groups()
    for account in (a.replace(" ", "") for a in accounts):
        assert int("".join(str(int(c, 36)) for c in account[4:] + account[:4])) % 97 == 1
    assert re.fullmatch(r"From [\da-f:]{20} to [a-f]{2}\d\d::\d\.", new[4]) and "2001:db8" not in new[4]
    woman, family, man = re.fullmatch(r"Yesterday (\w+) (\w+) met (\w+) [A-Z]'[A-Z][a-z]{4}; \2 left\.", new[5]).groups()
    assert woman in surrogates.GIVEN_NAMES["female", "latin"] and man in surrogates.GIVEN_NAMES["male", "latin"] and family != "Miller"
    first, ruth, bruno = re.fullmatch(r"Mrs (\w+) (?:\w+), Mrs (\w+) \w+ and Mr (\w+) \w+: \2 smiled\.", new[6]).groups()
    assert first.endswith("a") and ruth.endswith("e") and bruno.endswith("o") and not {first, ruth, bruno} & {"Wilhelmina", "Ruth", "Bruno"}


def test_surrogates_of_different_values_differ(spark):
    rows = spark.range(20_000).selectExpr("concat('10.0.', id div 256, '.', id % 256) AS v").union(
        spark.range(20_000).selectExpr("concat('+1 (202) 555-', lpad(id % 10000, 4, '0')) AS v").distinct()
    )
    new = rows.select("v", surrogates.surrogate(F.col("v"), "key").alias("new"))
    assert new.select("new").distinct().count() == rows.count() and new.where("v = new").count() == 0


def test_rule_measurements_against_plain_counts(spark):
    texts = [
        "a a a a", "x y z\nx y z\n\n \nx y z", "one two three four one two three", prose(1, 80), "# $ <b> | *", (prose(2, 9) + "\n") * 9, *ODD,
    ]
    ledger = rules.rule_ledger(docs(spark, texts))
    for i, r in by_id(ledger).items():
        text = texts[i] or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        windows = [tuple(words[j : j + 3]) for j in range(len(words) - 2)]
        counts = {}
        for w in windows:
            counts[w] = counts.get(w, 0) + 1
        covered = {j + k for j, w in enumerate(windows) if counts[w] > 1 for k in range(3)}
        lines = [x for x in text.split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
        symbols = len(re.findall(r"[#*$%&|<>]", text))
        assert (r.n_words, r.word_chars, r.n_symbols) == (len(words), sum(map(len, words)), symbols), i
        assert (r.n_dup_lines, r.n_repeat_words) == (len(lines) - len(set(lines)), len(covered)), i
    failed = {r.doc_id: r.failures for r in ledger.collect()}
    report = {r.rule: r for r in rules.ablations(ledger, 1).collect()}
    for name in rules.POLICIES[1]:
        bit, all_bits = rules.mask([name]), rules.mask(rules.POLICIES[1])
        assert report[name].failed == sum(f & bit > 0 for f in failed.values())
        assert report[name].kept_without_rule == sum(f & all_bits == bit for f in failed.values())
    for i, r in by_id(rules.with_ablations(ledger, 1)).items():
        only = next((n for n in rules.POLICIES[1] if failed[i] & all_bits == rules.mask([n])), None)
        assert (r.only_failure, r.kept_without_rule) == (only, report[only].kept_without_rule if only else None)


def test_archives_read_back(spark, scratch_dir):
    pages = [prose(i % 40, 60) for i in range(60)] + [None, "", "é" * 100_000]
    rows = [(i, t, f"http://example.com/{i}\r\nX: y" if i % 5 else None) for i, t in enumerate(pages)]
    path = os.path.join(scratch_dir, "warc")
    archives.write_archives(spark.createDataFrame(rows, "page_id long, html string, url string").repartition(3), path, least_bytes=1)
    got = {r.record_id: r for r in archives.read_archives(spark, path).collect()}
    assert len(got) == len(pages)
    for i, text in enumerate(pages):
        payload = (text or "").encode()
        last = max(j for j, t in enumerate(pages) if (t or "") == (text or "")) if payload else i
        r = got[f"urn:page:{i}"]
        assert (r.payload_bytes, r.payload_digest) == (len(payload), archives.digest(payload))
        assert (r.record_type, r.refers_to) == (("response", None) if i == last else ("revisit", f"urn:page:{last}"))
        assert r.payload == (payload if i == last else None)


def test_archive_dictionary_is_trained_despite_long_pages():
    records = [prose(i, 150_000).encode() for i in range(2)] + [prose(i, 300).encode() for i in range(2, 300)]
    for part in (records, records[:2]):
        content = b"".join(archives.compressed(part))
        # A trained dictionary starts with its own magic number.
        assert content[8:12] == bytes.fromhex("37a430ec")
        assert list(archives.frames(content)) == part


def test_pipeline_stages_with_missing_and_repeated_ids(spark):
    rows = [
        (None, prose(1, 40)), (None, prose(2, 40)), (5, prose(3, 40)), (5, prose(3, 40)), (5, prose(4, 40)),
        (None, prose(5, 40)), (9, prose(5, 40)), (8, prose(5, 40)),
    ]
    table = spark.createDataFrame([(i, t, "s") for i, t in rows], "doc_id long, text string, source string").repartition(3)
    once = sorted([(None, prose(1, 40)), (None, prose(2, 40)), (5, prose(3, 40)), (5, prose(4, 40)), (8, prose(5, 40))], key=str)
    for stage in (corpus_pipeline.drop_copies, corpus_pipeline.drop_near_copies):
        assert sorted(((r.doc_id, r.text) for r in stage(spark, table, "").collect()), key=str) == once
    # The mix takes one and a half times the words; all rows have equally many.
    mixed = corpus_pipeline.mix(spark, table, "")
    taken = {tuple(r)[:2]: r["count"] for r in mixed.groupBy("doc_id", "text").count().collect()}
    assert mixed.columns == table.columns and sum(taken.values()) == 12
    assert all(rows.count(row) <= taken[row] <= 2 * rows.count(row) for row in rows)
