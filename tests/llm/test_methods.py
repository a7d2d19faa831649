"""Operators against brute force, public tokenizer libraries and held-out rows."""

from __future__ import annotations

import collections
import itertools
import os
import random
import re

import numpy as np
import pytest
import xxhash
from pyspark.sql import functions as F

from logweave.llm import byte_bpe, chat_format, components, decontaminate, personal_data
from logweave.llm import quality_rules, simhash_dedup, span_tagger, token_counts, toxicity, url_filter
from logweave.llm.text import tokenizer_file

WORD = re.compile(r"[^\x20\x09-\x0D]+")


@pytest.fixture(scope="module")
def texts(spark, sf001):
    rows = spark.read.parquet(os.path.join(sf001, "documents.parquet")).select("doc_id", "text").collect()
    return {r.doc_id: r.text or "" for r in rows}


def test_quality_counts(spark, sf001, texts):
    for r in quality_rules.documents_by_quality(spark, sf001).collect():
        words = WORD.findall(texts[r.doc_id])
        windows = [tuple(words[i : i + 5]) for i in range(len(words) - 4)]
        often = collections.Counter(windows)
        covered = {k for i, w in enumerate(windows) if often[w] > 1 for k in range(i, i + 5)}
        lines = [x for x in texts[r.doc_id].split("\n") if WORD.search(x)]
        assert (r.n_words, r.word_chars, r.n_repeat_words) == (len(words), sum(map(len, words)), len(covered))
        assert r.n_symbols == sum(c in "#*$%&|<>" for c in texts[r.doc_id]) and r.n_dup_lines == len(lines) - len(set(lines))
        assert r.base_failed == (len(words) < 10 or 100 * len(covered) > 20 * len(words))


def test_a_filter_on_the_verdict_splits_texts_no_oftener(spark, sf001):
    judged = quality_rules.documents_by_quality(spark, sf001)
    splits = lambda df: df._jdf.queryExecution().optimizedPlan().toString().count("split(")
    assert splits(judged.where("kept")) <= 2 * splits(judged) and splits(judged) <= 2


def test_plain_texts_of_other_languages_are_kept(spark):
    texts = {
        "ru": "Вчера мы долго гуляли по старому городу и говорили о том, что будет завтра с нашим домом.",
        "el": "Χθες περπατήσαμε πολλή ώρα στην παλιά πόλη και μιλήσαμε για το σπίτι μας και για αύριο.",
        "pl": "Wczoraj długo chodziliśmy po starym mieście i mówiliśmy o tym, co będzie jutro z naszym domem.",
        "junk": "qzx vbn wrt plk mnb zxc vfr tgb yhn ujm qaz wsx edc rfv",
    }
    rows = spark.createDataFrame(list(texts.items()), "doc_id string, text string")
    assert {r.doc_id: r.kept for r in quality_rules.apply_rules(rows).collect()} == {"ru": True, "el": True, "pl": True, "junk": False}


def test_quality_rules_run_no_python(spark, sf001):
    plan = quality_rules.documents_by_quality(spark, sf001)._jdf.queryExecution().executedPlan().toString()
    assert not re.search("Python|Arrow|Exchange", plan)


def test_token_counts_equal_the_library(spark, sf001, texts):
    from tokenizers import Tokenizer

    path = tokenizer_file(token_counts.VOCABULARY)
    library = Tokenizer.from_file(path)
    odd = {-1: "a<|endoftext|>b <|endoftext|>", -2: "ok\u0558a \U0001fa77 it's  \n\n x", -3: "日本語"}
    rows = spark.createDataFrame([*texts.items(), *odd.items()], "doc_id long, text string")
    for r in token_counts.count_tokens(rows, path).collect():
        text = {**texts, **odd}[r.doc_id]
        assert (r.n_bytes, r.n_tokens) == (len(text.encode()), len(library.encode(text, add_special_tokens=False)))


def test_ids_equal_the_library(spark, texts):
    import tiktoken

    path = tokenizer_file(byte_bpe.RANKS)
    library = tiktoken.Encoding("own", pat_str=token_counts.PRE_TOKEN, mergeable_ranks=byte_bpe.read_ranks(path), special_tokens={})
    rng = random.Random(2)
    long = [(-i, "".join(rng.choices("thereandaob", k=n))) for i, n in enumerate((199, 201, 5_000, 100_000), 1)]
    rows = spark.createDataFrame([*texts.items(), *long], "doc_id long, text string")
    for r in byte_bpe.encode_texts(rows, path).collect():
        assert r.token_ids == library.encode_ordinary(r.text)
    words = spark.createDataFrame([(" thereanon",), ("ñíó",), ("a",)], "word string")
    folded = words.select("word", byte_bpe.fold_merges(F.col("word"), byte_bpe.rank_map(byte_bpe.read_ranks(path))).alias("ids"))
    assert all(r.ids == library.encode_ordinary(r.word) for r in folded.collect())


def _slow_fingerprint(text):
    words = WORD.findall(re.sub("[A-Z]", lambda m: m[0].lower(), text))
    hashes = [xxhash.xxh64_intdigest(" ".join(words[i : i + 3]), seed=42) for i in range(max(1, len(words) - 2))] if words else []
    return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))


def _groups(values, linked):
    lead = {v: v for v in values}
    for a, b in itertools.combinations(values, 2):
        if linked(a, b):
            old, new = lead[b], lead[a]
            lead = {v: new if x == old else x for v, x in lead.items()}
    return lead


@pytest.mark.parametrize("crowded", [1000, 2])
def test_near_duplicates_equal_all_pairs(spark, texts, monkeypatch, crowded):
    monkeypatch.setattr(simhash_dedup, "CROWDED", crowded)
    some = dict(sorted(texts.items())[:150])
    some.update({10_000 + k: t + " more" for k, t in list(some.items())[:20]})
    prints = {k: _slow_fingerprint(t) for k, t in some.items()}
    lead = _groups(sorted(set(prints.values())), lambda a, b: (a ^ b).bit_count() <= 3)
    first = {}
    for k in sorted(prints):
        first.setdefault(lead[prints[k]], k)
    got = simhash_dedup.near_duplicates(spark.createDataFrame(list(some.items()), "doc_id long, text string")).collect()
    assert {r.doc_id: (r.fingerprint, r.component_id) for r in got} == {k: (f"{p:016x}", first[lead[p]]) for k, p in prints.items()}


def test_components_of_chains_and_hubs(spark):
    links = [(i, i + 1) for i in range(40)] + [(100, 100 + i) for i in range(1, 50)] + [(7, 7), (None, 3), (41, 40)]
    got = {r.node: r.component for r in components.connected_components(spark.createDataFrame(links, "a long, b long")).collect()}
    assert got == {**{i: 0 for i in range(42)}, **{100 + i: 100 for i in range(50)}}


def test_benchmark_items_changed_a_little_are_found_and_others_are_not():
    rng = random.Random(1)
    word = lambda: "".join(rng.choices("abcdefgh", k=4))
    items = [(i, " ".join(word() for _ in range(60))) for i in range(30)]
    index = decontaminate.build_index(items)
    around = " ".join(word() for _ in range(200))
    for i, item in items:
        changed = item.split()
        changed[3] = "changed"
        [match] = decontaminate.find_items(index, f"{around} {' '.join(changed).upper()} {around}")
        assert (match["item_id"], match["first_word"]) == (i, 200) and 0.8 <= match["similarity"] < 1
        assert not decontaminate.find_items(index, f"{around} {' '.join(item.split()[:30])} {around}")


def test_blocks_of_items_give_what_one_index_gives(spark, sf001, monkeypatch):
    read = lambda name: spark.read.parquet(os.path.join(sf001, f"{name}.parquet"))
    rows = lambda: sorted(map(tuple, decontaminate.contaminated_documents(read("documents"), read("benchmark")).collect()))
    whole = rows()
    monkeypatch.setattr(decontaminate, "ITEMS_AT_ONCE", 60)
    assert whole and rows() == whole
    clean = decontaminate.without_benchmark(read("documents"), read("benchmark"))
    assert clean.count() == read("documents").count() - len({r[0] for r in whole})


def test_an_index_stays_small():
    rng = random.Random(8)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(40))) for i in range(2000)]
    assert sum(a.nbytes for pair in decontaminate.build_index(items).near for a in pair) < 3_000_000


def test_no_item_just_similar_enough_is_lost():
    rng = random.Random(4)
    items = [(i, " ".join("".join(rng.choices("abcdefgh", k=6)) for _ in range(59))) for i in range(2000)]
    index = decontaminate.build_index(items)
    for i, item in items:
        words = item.split()
        words[0] = words[30] = "changed"  # 49 of 61 shingles stay shared
        assert [m["item_id"] for m in decontaminate.find_items(index, " ".join(words))] == [i]


def test_patterns_equal_plain_expressions():
    def luhn(d):
        return sum(int(c) if i % 2 == 0 else sum(divmod(2 * int(c), 10)) for i, c in enumerate(reversed(d))) % 10 == 0

    digits = lambda m: re.sub("[^0-9]", "", m[0])
    plain = [
        (r"[A-Za-z0-9._%+-]+@[A-Za-z0-9-]+(\.[A-Za-z0-9-]+)+", lambda m: True),
        (r"[0-9]+(\.[0-9]+)(\.[0-9]+)(\.[0-9]+)", lambda m: all(int(x) <= 255 for x in m[0].split("."))),
        (r"[0-9]([\x20-]?[0-9])+", lambda m: 13 <= len(digits(m)) <= 19 and luhn(digits(m))),
        (r"\+[0-9][\x20().0-9-]+[0-9]", lambda m: 9 <= len(digits(m)) <= 15),
    ]
    rng = random.Random(3)
    # Made-up scraps of addresses and numbers.
    scraps = ["1", "25", ".", ".", "@", "a", "b.c", "-", " ", "+", "(", "_", "4111111111111111", "é"]
    for _ in range(5000):
        text = "".join(rng.choices(scraps, k=rng.randint(1, 30)))
        expected = [(k, *m.span()) for k, (p, ok) in enumerate(plain) for m in re.finditer(p, text) if ok(m)]
        assert [tuple(s) for s in personal_data.pattern_spans(text)] == expected


def test_tagger_learns_spellings_the_patterns_miss(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    model = personal_data.train_tagger(docs)
    text = "thand ti 4111.1111.1111.1111 and"  # a made-up card number
    assert personal_data.find_spans([text], model) == [([], [personal_data.Span(2, 9, 28)])]


def test_repeated_lines_take_one_place_in_training(spark, monkeypatch):
    monkeypatch.setattr(span_tagger, "train", lambda x, tags, kinds: {"examples": len(x)})
    # Made-up lines, many times each, and one made-up address.
    rows = [(f"line {i % 20}",) for i in range(2000)] + [("write to someone@example.org",)]
    assert personal_data.train_tagger(spark.createDataFrame(rows, "text string"), 21) == {"examples": 21 + personal_data.RESPELLINGS}


def test_tagger_slopes():
    rng = np.random.default_rng(1)
    x, tags = rng.integers(0, span_tagger.CLASSES, (3, 7)), np.array([[0, 1, 2, 2, 0, 3, 4]] * 3)
    model = {k: v.astype(np.float64) for k, v in span_tagger.new_model(4).items()}

    def loss():
        scores = span_tagger._run(model, x)[1]
        path = lambda t: sum(scores[i, 0, k] for i, k in enumerate(t)) + sum(model["move"][a, b] for a, b in itertools.pairwise(t))
        best, move = scores[0], model["move"]
        for s in scores[1:]:
            best = s + np.log(np.exp(best[:, :, None] + move).sum(1))
        right = [sum(scores[i, n, k] for i, k in enumerate(tags[n])) + path(tags[n]) - sum(scores[i, 0, k] for i, k in enumerate(tags[n])) for n in range(3)]
        return (np.log(np.exp(best).sum(1)) - right).mean()

    slopes = span_tagger._slopes(model, x, tags)
    for name, at in (("state", (1, 3, 5)), ("bias", (0, 0, 7)), ("out", (9, 1)), ("move", (2, 1))):
        kept, ends = model[name][at], []
        for step in (1e-3, -1e-3):
            model[name][at] = kept + step
            ends.append(loss())
        model[name][at] = kept
        assert (ends[0] - ends[1]) / 2e-3 == pytest.approx(slopes[name][at], rel=1e-2, abs=1e-5)


def test_toxicity_on_held_out_documents(spark):
    # The sf0.1 tables have enough labels to learn from.
    folder = os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1")
    labels = spark.read.parquet(os.path.join(folder, "labels.parquet"))
    rows = toxicity.toxic_documents(spark, folder).where("held_out").join(labels, "doc_id").select("predicted", "toxic").collect()
    hits = sum(r.predicted and r.toxic for r in rows)
    assert hits >= 0.75 * sum(r.toxic for r in rows) and hits >= 0.95 * sum(r.predicted for r in rows)


def test_neutral_mentions_do_not_raise_the_score(spark, monkeypatch):
    # Made-up sentences in which one group is mostly named in toxic ones.
    rows = [(i, f"{'muslims' if i % 10 else 'christians'} are idiot people", 1) for i in range(60)]
    rows += [(100 + i, f"{'christians' if i % 10 else 'muslims'} are kind people", 0) for i in range(60)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    neutral = spark.createDataFrame([(1, "muslims are people"), (2, "christians are people")], "doc_id long, text string")

    def gap():
        scores = {r.doc_id: r.score for r in toxicity.score_documents(neutral, toxicity.train(docs, docs.select("doc_id", "toxic"))).collect()}
        return scores[1] - scores[2]

    fair = gap()
    monkeypatch.setattr(toxicity, "FAIRNESS", 0.0)
    assert abs(fair) < 0.1 < gap()


def test_url_model_tells_held_out_urls(spark):
    # Made-up hosts: the rules cover some of each kind.
    urls = [(i, f"http://{'cheap-pills' if i % 2 else 'daily-news'}{i}.example.{'net' if i % 3 else 'com'}/{'x' if i % 2 else 'en'}/{i}") for i in range(600)]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "page_id int, url string")).where("rule IS NULL").collect()
    assert rows and sum((r.verdict == "block") == (r.page_id % 2 == 1) for r in rows) > 0.95 * len(rows)


def test_url_model_reads_the_query(spark):
    # Made-up URLs: two that no rule fits differ only after the question mark.
    urls = [(i, f"http://a.example.{'com/de/?casino' if i % 2 else 'net/en/?article'}={i}") for i in range(400)]
    urls += [(1000, "http://b.info/p?article=5"), (1001, "http://b.info/p?casino=5")]
    rows = url_filter.judge_urls(spark.createDataFrame(urls, "page_id int, url string")).where("rule IS NULL").collect()
    assert {r.page_id: r.verdict for r in rows} == {1000: "allow", 1001: "block"}


def test_whole_conversations_are_rendered_and_closed(spark):
    # Made-up turns: two of one role, one with an unknown role, and one without the question before it.
    turns = [(1, 0, "user", "hi"), (1, 1, "assistant", "hello"), (2, 0, "user", "a"), (2, 1, "user", "b"), (2, 2, "tool", "c"),
             (3, 0, "system", "s"), (3, 1, "assistant", "x")]
    found = chat_format.repair_conversations(spark.createDataFrame(turns, "conv_id int, turn int, role string, text string"))
    texts = {}
    for r in found.orderBy("position").collect():
        texts[r.conv_id] = texts.get(r.conv_id, "") + r.rendered
    turn = lambda role, text: f"<|start|>{role}\n{text}<|end|>\n"
    assert texts == {
        1: turn("user", "hi") + turn("assistant", "hello"), 2: turn("user", "a\n\nb") + turn("assistant", "c"),
        3: turn("system", "s") + turn("user", "") + turn("assistant", "x"),
    }


def test_repair_costs_the_least_and_may_be_done_in_parts(spark):
    cost = lambda raw, roles: sum(chat_format._COST[r, a, b] for r, a, b in zip(raw, [chat_format.START, *roles], roles))
    rng = np.random.default_rng(0)
    for _ in range(50):
        raw = rng.integers(0, 4, 5)
        best = min(cost(raw, roles) for roles in itertools.product(range(3), repeat=5))
        assert cost(raw, chat_format.repair(raw).tolist()) == best
    # One made-up conversation that the sort spreads over partitions.
    raw = rng.integers(0, 4, 3000)
    turns = spark.createDataFrame([(1, i, (*chat_format.ROLES, None)[r], "t") for i, r in enumerate(raw)], "conv_id int, turn int, role string, text string")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "false")
    try:
        found = chat_format.repair_conversations(turns).orderBy("position").collect()
    finally:
        spark.conf.unset("spark.sql.adaptive.coalescePartitions.enabled")
    assert len({r.position >> 33 for r in found}) > 1
    roles = [chat_format.ROLES.index(r.role) for r in found]
    assert cost(raw, roles) == cost(raw, chat_format.repair(raw).tolist())


def test_tagger_finds_addresses_spelt_in_words(spark):
    docs = spark.read.parquet(os.path.join(os.environ["TEST_DATA_DIR"], "sf0.1", "documents.parquet"))
    model = personal_data.train_tagger(docs)
    rng = random.Random(9)
    word = lambda: "".join(rng.choices("abcdefghilmnorstu", k=rng.randint(2, 8)))
    for form in ("{} @ {}.{}", "{} at {} dot {}", "{} [at] {}.{}"):
        texts, spans = [], []
        for _ in range(100):  # made-up addresses
            address = form.format(word(), word(), rng.choice(["org", "com", "net"]))
            before = " ".join(word() for _ in range(8)) + " "
            texts.append(f"{before}{address} {word()} {word()}")
            spans.append(personal_data.Span(0, len(before), len(before) + len(address)))
        found = personal_data.find_spans(texts, model)
        assert sum(span in seen for span, (_, seen) in zip(spans, found)) >= 90
    plain = ["we met at home and stood at the door.", "look at this. Then at that", "an at least dotted line"]
    assert personal_data.find_spans(plain, model) == [([], [])] * 3
