"""Corpus operators against brute-force versions, on small rows built here (all texts are made up)."""

from __future__ import annotations

import random
import re
import zlib
from collections import Counter
from itertools import combinations

import numpy as np
import pyarrow as pa
import pytest
from emporia.llm import contamination, packing, personal, quality, rules, sharding, similar, template, toxicity, unigram
from emporia.llm.tokens import encode, encoders, tokenizer_file
from emporia.llm.words import shingle_sets, words_of

SCHEMA = "doc_id long, text string, lang string, source string, n_chars long, shard int, offset string"
WORD = re.compile(r"[^\x20\x09-\x0D]+")


def prose(seed: int, n: int) -> str:
    """``n`` random words."""
    draw = random.Random(seed)
    return " ".join("".join(draw.choices("abcdefgh", k=draw.randint(1, 6))) for _ in range(n))


ODD_TEXTS = [None, "", " \t\n", "word", "a b c d", "Ünï çödé 漢字 \U0001f600", "same same same same same same same", "x" * 30_000, "tail \n\n line\nline\nline\n"]


@pytest.fixture(scope="module")
def documents(spark):
    """Random texts with copies, near copies, a repeated row and odd texts; two columns carry names that operators also use."""
    texts = [prose(k % 40, 30 + 9 * (k % 40)) for k in range(60)]
    near = prose(5, 75).split()
    for k in range(8):
        changed = list(near)
        changed[3 * k] = "changed"
        texts.append(" ".join(changed).upper() if k % 2 else " ".join(changed))
    rows = [(k, t, "en", None, None, 7, "x") for k, t in enumerate([*texts, *ODD_TEXTS])]
    return spark.createDataFrame([*rows, rows[3], (None, "no id here", None, None, None, None, None)], SCHEMA)


@pytest.fixture(scope="module")
def empty(spark):
    """A table of documents without rows."""
    return spark.createDataFrame([], SCHEMA)


def test_shards_are_contiguous_and_balanced(documents, empty):
    rows = sharding.shard_documents(documents, 4).collect()
    texts = {r.doc_id: r.text for r in documents.collect()}
    assert len(rows) == documents.count()
    for r in rows:
        raw = (texts[r.doc_id] or "").encode()
        assert (r.size, r.text_crc32) == (len(raw) + 1, zlib.crc32(raw))
    total, largest = sum(r.size for r in rows), max(r.size for r in rows)
    for shard in range(4):
        own = [r for r in rows if r.shard == shard]
        assert sorted(r.slot for r in own) == list(range(len(own)))
        assert abs(sum(r.size for r in own) - total / 4) <= largest
    assert sharding.shard_documents(empty, 4).count() == 0


def test_copies_share_a_shard_unless_none_can_hold_them(spark):
    texts = ["hot " * 50] * 900 + ["warm " * 9] * 300 + [prose(k % 700, 12) for k in range(2000)]
    rows = sharding.shard_documents(spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string"), 8).collect()
    sizes, shards = [0] * 8, {}
    for r in rows:
        sizes[r.shard] += r.size
        shards.setdefault(texts[r.doc_id], set()).add(r.shard)
    assert len(rows) == len(texts) and max(sizes) - min(sizes) <= 0.02 * sum(sizes) / 8
    assert len(shards.pop("hot " * 50)) > 1 and all(len(s) == 1 for s in shards.values())
    for shard in range(8):
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))


def test_fast_encoder_equals_tokenizer():
    exact = encoders(tokenizer_file())[0]
    for text in [*ODD_TEXTS[1:], "It's  20 %\r\n\tdone <|endoftext|>  ", " " * 6000 + "x", prose(1, 300)]:
        assert encode(text, tokenizer_file()).tolist() == exact.encode(text, add_special_tokens=False).ids


def test_packing_keeps_every_token(documents, empty):
    rows = packing.pack_pieces(packing.token_pieces(documents, 64, tokenizer_file(), keep_ids=True), 64).collect()
    by_sequence, by_document = {}, {}
    for r in rows:
        by_sequence.setdefault(r.sequence_id, []).append(r)
        by_document.setdefault(r.doc_id, set()).add((r.start, tuple(r.ids)))
        assert len(r.ids) == r.length
    for own in by_sequence.values():
        end = 0
        for r in sorted(own, key=lambda r: r.offset):
            assert r.offset == end
            end += r.length
        assert end <= 64
    for r in documents.collect():
        assert [i for _, ids in sorted(by_document[r.doc_id]) for i in ids] == [*encode(r.text or "", tokenizer_file()).tolist(), packing.END_ID]
    assert len(by_sequence) <= 1.02 * sum(r.length for r in rows) / 64 + 1
    assert packing.pack_pieces(packing.token_pieces(empty, 64, tokenizer_file()), 64).count() == 0


def test_best_fit_takes_the_fullest_bin_with_room():
    bins = packing.best_fit(np.array([6, 5, 4, 3, 2]), 10)
    assert bins[0] == bins[2] and bins[1] == bins[3] == bins[4]


def naive_sets(texts):
    """Distinct five-word shingles by plain Python."""
    found = []
    for text in texts:
        words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        found.append({tuple(words[k: k + 5]) for k in range(len(words) - 4)} if len(words) > 4 else {tuple(words)} if words else set())
    return found


def naive_groups(ids, texts):
    """Set size and smallest connected id of every document, by comparing all pairs."""
    sets, group = naive_sets(texts), dict(zip(ids, ids, strict=True))
    for a, b in combinations(range(len(ids)), 2):
        both = len(sets[a] & sets[b])
        if both and 100 * both >= 75 * (len(sets[a]) + len(sets[b]) - both):
            old, new = sorted((group[ids[a]], group[ids[b]]), reverse=True)
            group = {k: new if v == old else v for k, v in group.items()}
    return {i: (len(s), group[i]) for i, s in zip(ids, sets, strict=True)}


def test_similar_groups_equal_all_pairs(documents, empty):
    rows = documents.filter("doc_id is not null").dropDuplicates(["doc_id"])
    ids, texts = zip(*[(r.doc_id, r.text) for r in rows.collect()], strict=True)
    got = {r.doc_id: (r.n_shingles, r.component_id) for r in similar.similar_groups(rows).collect()}
    assert got == naive_groups(ids, texts)
    assert similar.similar_groups(documents).count() == documents.count()
    assert similar.similar_groups(empty).count() == 0


@pytest.mark.parametrize("block", [7, 2000])
def test_similar_groups_among_many_texts_around_the_threshold(spark, monkeypatch, block):
    monkeypatch.setattr(similar, "BLOCK_CLASSES", block)
    draw = random.Random(5)
    rows = []
    for family in range(4):
        base = [f"w{family}x{k}" for k in range(100)]
        for member in range(50):
            words = list(base)
            for place in draw.sample(range(100), draw.choice([1, 2, 3, 4, 5]) if family else 5):
                words[place] = f"v{family}x{member}x{place}"
            rows.append((len(rows), " ".join(words)))
    expected = naive_groups(*zip(*rows, strict=True))
    got = similar.similar_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert {r.doc_id: (r.n_shingles, r.component_id) for r in got} == expected
    assert 4 < len({group for _, group in expected.values()}) < len(rows)


def test_word_hashes_do_not_depend_on_the_batch():
    texts = [prose(k, 40) for k in range(5)]
    whole, first = shingle_sets(words_of(pa.array(texts)))
    for k, text in enumerate(texts):
        assert shingle_sets(words_of(pa.array([text])))[0].tolist() == whole[first[k]: first[k + 1]].tolist()


def test_contamination_survives_substitutions(spark, documents, empty):
    item = prose(900, 30).split()
    changed = [w if k % 9 else "other" for k, w in enumerate(item)]
    texts = [prose(1, 50) + " " + ", ".join(item).upper() + ". " + prose(2, 20), prose(3, 60), " ".join(changed), None, " ".join(item[:6]), "tiny item here"]
    docs = spark.createDataFrame([(k, t, k) for k, t in enumerate(texts)], "doc_id long, text string, item_id int")
    benchmark = spark.createDataFrame([(5, " ".join(item)), (6, None), (7, ""), (8, "tiny item here")], "item_id long, text string")
    rows = contamination.find_contamination(docs, benchmark).collect()
    assert {(r.doc_id, r.item_id) for r in rows} == {(0, 5), (2, 5), (5, 8)}
    assert next(r for r in rows if r.doc_id == 0)[2:] == (50, 30, 30)
    assert contamination.find_contamination(documents, benchmark.limit(0)).count() == 0
    assert contamination.find_contamination(empty, benchmark).count() == 0


def test_short_items_are_found_with_any_fifth_of_their_words_replaced():
    for length in range(1, 15):
        item = [f"w{k}" for k in range(length)]
        texts = []
        for places in combinations(range(length), length // 5):
            texts.append(" ".join(["before", *("other" if k in places else w for k, w in enumerate(item)), "after"]))
        too_many = " ".join("other" if k <= length // 5 else w for k, w in enumerate(item))
        index = contamination.index_items(pa.table({"item_id": [7], "text": [" ".join(item)]}))
        rows = contamination.overlaps(pa.array([*texts, too_many]), index, 12)
        assert [(r[0], r[4]) for r in rows] == [(k, length - length // 5) for k in range(len(texts))]


def test_quality_rules_equal_plain_counts(documents, empty):
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    for r in rules.apply_rules(documents).collect():
        text = texts[r.doc_id]
        words = WORD.findall(text)
        windows = list(zip(words, words[1:], words[2:], strict=False))
        twice = {k + j for k, w in enumerate(windows) if Counter(windows)[w] > 1 for j in range(3)} if len(words) < 1000 else set()
        lines = [x for x in text.split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(twice))
        assert r.base_failed == (len(words) < 50 or 100 * len(twice) > 50 * len(words))
        assert r.kept == (not r.base_failed and not r.failed_rules)
    assert rules.apply_rules(empty).count() == 0


def test_token_counts_equal_full_search(documents, empty):
    pieces = unigram.vocabulary(tokenizer_file("piece_bpe_32k.model"))
    trie = unigram.PrefixTrie(pieces)
    for word in ["hello", "unbelievable", "zzzqj", "漢字", "\U0001f600", "he", "help", ""]:
        best = [(0.0, 0)]
        for end in range(1, len(word) + 1):
            n = len(word[end - 1].encode())
            options = [(best[end - 1][0] + n * trie.byte_score, -best[end - 1][1] - n)]
            options += [(best[s][0] + pieces[word[s:end]], -best[s][1] - 1) for s in range(end) if word[s:end] in pieces]
            score, tokens = max(options)
            best.append((score, -tokens))
        assert trie.count(word) == best[-1][1]
    rows = unigram.count_tokens(documents, tokenizer_file("piece_bpe_32k.model")).collect()
    texts = {r.doc_id: r.text or "" for r in documents.collect()}
    assert all((r.n_words, r.n_tokens) == (len(w := WORD.findall(texts[r.doc_id])), sum(trie.count("▁" + x) for x in w)) for r in rows)
    assert unigram.count_tokens(empty, tokenizer_file("piece_bpe_32k.model")).count() == 0


@pytest.mark.parametrize(("text", "found"), [  # invented addresses and numbers
    ("mail a.b@example.com, now", ["email:a.b@example.com"]),
    ("a@b.c_d@e.f", ["email:a@b.c", "email:_d@e.f"]),
    ("at 10.0.0.256 or 10.0.0.25", ["ip:10.0.0.25"]),
    ("4111 1111 1111 1111 and 4111 1111 1111 1112", ["card:4111 1111 1111 1111"]),
    ("call +1 (555) 010-9999.", ["phone:+1 (555) 010-9999"]),
    ("é write jane [at] example (dot) org!", ["email:jane [at] example (dot) org"]),
    ("write jane at example dot org today", ["email:jane at example dot org"]),
    ("jаne@exаmple.com", ["email:jаne@exаmple.com"]),
    ("call plus one five five five zero one zero nine nine nine nine ok", ["phone:plus one five five five zero one zero nine nine nine nine"]),
    ("mail jane at gmail.com", ["email:jane at gmail.com"]),
    ("mail jane@gmail dot com", ["email:jane@gmail dot com"]),
    ("(jane at example dot dev)", ["email:jane at example dot dev"]),
    ("me at john dot smith at mail.example dot mx.", ["email:john dot smith at mail.example dot mx"]),
    ("jаne＠example dot com", ["email:jаne＠example dot com"]),
    ("host at 10 (dot) 0 (dot) 0 (dot) 1", ["ip:10 (dot) 0 (dot) 0 (dot) 1"]),
    ("visit us at example.com", []), ("good at math.But he looked at polka dot dresses", []),
    ("look at the dot on one two three", []), ("", []), ("@" * 50, []), ("１０.０.０.１", ["ip:１０.０.０.１"]),
])
def test_personal_data_maps_back_to_the_source(text, found):
    base = personal.plain_spans(text)
    spans = sorted(base + personal.disguised_spans(text, base))
    got = [f"{personal.KINDS[k]}:{text[a:b]}" for a, k, b in spans]
    assert [g for g in got if g in found] == found and (found or not got)


@pytest.mark.parametrize("address", [  # invented addresses, each with a part that looks like a whole one
    "jоhn@example.com", "john (dot) smith@example.com", "jane@mail.example (dot) com"])
def test_partly_disguised_addresses_are_masked_whole(address):
    assert personal.masked(f"to {address}, now") == "to [email], now"


def test_masking_keeps_rows_and_columns(spark, documents):
    assert personal.masked("to a@b.co or +1 555 010 9999") == "to [email] or [phone]"
    masked = personal.mask_personal_data(documents)
    assert masked.schema == documents.schema
    assert sorted(map(str, masked.collect())) == sorted(map(str, documents.collect()))
    assert personal.find_personal_data(documents).count() == documents.count()


PAGE = ("<html><head><title>t</title><script>var x='</p>'</script></head><body><nav><ul><li><a href=/>Home</a></ul></nav>"
        "<div class='ad'>Buy</div>{}<aside>more</aside><footer>&copy; us</footer>")


def test_main_text_leaves_the_template_out(spark):
    pages = [(k, f"http://one.example/{k}", PAGE.format(f"<div>Share this</div><div>Rate it</div><div><p>Story &amp; {k}\n  goes<br>on <b>b</b>old {k}</p></div>")) for k in range(8)]
    pages += [(20, None, None), (21, "no url", ""), (22, "http://two.example/", PAGE.format("<article><h1>Head<p>Text<div class=comments>meh</div></article>")),
              (23, "http://two.example/", "plain < text")]
    got = {r.page_id: r.text for r in template.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()}
    assert got == {k: f"Story & {k} goes\non bold {k}" for k in range(8)} | {20: "", 21: "", 22: "Head\nText", 23: "plain < text"}


def test_classes_are_nested_into_a_template():
    frame, item = (1, 2, 3), (11, 12)

    def content(tokens, *classes):
        return [t for t, fixed in zip(tokens, template.nested_template(tokens, classes), strict=True) if not fixed]

    assert content([1, 50, 2, 11, 51, 12, 11, 12, 52, 3, 53], frame, item) == [50, 51, 52, 53]
    assert content([1, 2, 11, 3, 12], item, frame) == [11, 12]  # crosses the larger class
    assert content([11, 1, 12, 2, 3], item, frame) == [11, 12]
    assert content([2, 1, 3, 11, 12], frame, item) == [2, 1, 3]  # out of order
    assert content([11, 1, 2, 3, 12], frame, item) == [] and content([5, 5], frame) == [5, 5]


def test_template_gives_the_text_of_pages_without_marked_article(spark, monkeypatch):
    # Made-up pages of a large host: fixed lines around the story and around each of its parts.
    monkeypatch.setattr(template, "PART_PAGES", 7)
    pages, texts = [], {}
    for k in range(60):
        parts = [f"Part {k}.{j} of the story" for j in range(1 + k % 4)]
        texts[k] = "\n".join([f"Story {k}", *parts])
        body = "".join(f"<div>Listen</div><div>{p}</div><div>Print</div>" for p in parts)
        pages.append((k, f"http://large.example/{k}", f"<div><div>Welcome back</div><div>Story {k}</div>{body}<div>All rights reserved</div></div>"))
    rows = spark.createDataFrame([*pages, pages[0]], "page_id long, url string, html string")
    got = template.extract_main_text(rows).collect()
    assert len(got) == 61 and {r.page_id: r.text for r in got} == texts
    assert "Listen" in template.slot_text(pages[0][2], ())
    assert template.extract_main_text(rows.limit(0)).count() == 0


def test_near_copies_of_an_article_are_returned_whole(spark):
    pages = [(k, f"http://one.example/{k}", PAGE.format(f"<article><h1>Part {k}</h1><p>Same</p><p>Again</p></article>")) for k in range(8)]
    got = template.extract_main_text(spark.createDataFrame(pages, "page_id long, url string, html string")).collect()
    assert {r.page_id: r.text for r in got} == {k: f"Part {k}\nSame\nAgain" for k in range(8)}


@pytest.mark.parametrize("page", [
    "<body class='single no-sidebar'><p>Text</p><div class=sidebar>more</div>",
    "<body><article class='post search-result'><p>Text</p></article>",
    "<div class='layout has-sidebar'><div>Title</div><main id=search><p>Text</p></main><div class=sidebar>more</div></div>",
    "<div class='page no-comments'><article><p>Text</p></article><ol class=comment-list><li><article>meh</article></ol></div>",
    "<div class='comments-open'><article><p>Text</p></article></div>",
])
def test_names_of_the_layout_do_not_hide_the_article(page):
    assert template.slot_text(page, ()) == "Text"


@pytest.fixture(scope="module")
def labelled(spark):
    """Good prose, bad lists, and insults of growing number, with labels."""
    rows, labels = [], []
    for k in range(400):
        words = prose(k, 40).split()
        bad, insults = k % 4 == 0, k % 5 if k % 3 == 0 else 0
        for j in range(insults):
            words[7 * j] = ("nitwit", "dunce", "oaf")[j % 3]
        rows.append((k, (" | " if bad else " ").join(words)))
        labels.append((k, int(not bad), int(insults > 0)))
    rows += [(900, None), (901, "")]
    return spark.createDataFrame(rows, "doc_id long, text string"), spark.createDataFrame([*labels, (None, 1, 1), (5000, None, None)], "doc_id long, quality int, toxic int")


def test_quality_and_severity_on_held_out_rows(labelled):
    docs, labels = labelled
    known = {r.doc_id: r for r in labels.collect()}
    train = labels.filter("doc_id % 2 = 0 or doc_id % 3 = 0")
    good = quality.score_quality(docs, quality.fit_quality(docs, train)).collect()
    assert len(good) == 402 and all(0 <= r.score <= 1 and r.predicted == (r.score >= 0.5) for r in good)
    held = [r for r in good if r.doc_id % 2 and r.doc_id in known]
    assert sum(r.predicted == known[r.doc_id].quality for r in held) > 0.95 * len(held)
    severe = {r.doc_id: r for r in toxicity.score_severity(docs, toxicity.fit_severity(docs, labels.filter("doc_id % 5 <> 4"))).collect()}
    assert sum(severe[k].predicted == r.toxic for k, r in known.items() if k in severe) > 0.95 * 400
    assert severe[4 * 3 + 72].severity > severe[1].severity
    assert quality.score_quality(docs, quality.fit_quality(docs, labels.limit(0))).count() == 402
    assert toxicity.score_severity(docs, toxicity.fit_severity(docs, labels.limit(0))).filter("predicted = 1").count() == 0
