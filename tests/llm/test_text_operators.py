"""Operators against brute-force versions on small made-up rows, odd ones included."""

import random
import re

import numpy as np
import pytest
import sentencepiece as library
import xxhash
from pyspark.sql import functions as F

from arledger.llm import decontamination, language, language_model, neighbours, sentencepiece, sharding, simhash, token_counts, toxicity, url_rules
from arledger.llm.queries import URL_RULES, tokenizer_file

WORDS = "the of and in to er on an re he tion ing Éa ß 你好 x1".split()


def texts(n: int, seed: int = 1) -> list[str | None]:
    """Made-up texts: null, empty, blank and very long ones, copies and near copies."""
    draw = random.Random(seed)
    out = [None, "", " \n\t", "one", "A b\nC  d", "word " * 20_000, "x" * 3000, "!!! 123 …"]
    while len(out) < n:
        kind = draw.random()
        if kind < 0.2:
            out.append(draw.choice(out))
        elif kind < 0.4 and out[-1]:
            out.append(out[-1][:400] + " " + draw.choice(WORDS))
        else:
            out.append(draw.choice([" ", "\n", "  "]).join(draw.choice(WORDS) for _ in range(draw.randrange(1, 60))))
    return out


def table(spark, rows, kind="doc_id long, text string"):
    return spark.createDataFrame(rows, kind)


@pytest.fixture(scope="module")
def docs(spark):
    """Documents with columns whose names the operators use themselves."""
    rows = [(i, t) for i, t in enumerate(texts(150))]
    return table(spark, rows).withColumn("key", F.lit("k")).withColumn("size", F.lit(1)).withColumn("component", F.lit(None).cast("int")), rows


def test_fingerprints_and_components(docs):
    frame, rows = docs

    def fingerprint(text):
        words = re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), text or ""))
        shingles = [words[i : i + 4] for i in range(max(1, len(words) - 3))] if words else []
        hashes = [xxhash.xxh64_intdigest(" ".join(s).encode(), 42) for s in shingles]
        return sum(1 << b for b in range(64) if 2 * sum(h >> b & 1 for h in hashes) > len(hashes))

    prints = {i: fingerprint(t) for i, t in rows}
    component = {i: i for i in prints}
    changed = True
    while changed:
        changed = False
        for a in prints:
            for b in prints:
                if component[b] < component[a] and (prints[a] ^ prints[b]).bit_count() <= 4:
                    component[a], changed = component[b], True
    for cell_rows in (1 << 16, 3):  # with 3, cells are split again and again
        found = simhash.near_duplicates(frame, cell_rows=cell_rows).collect()
        assert {r[0]: (int(r[1], 16), r[2]) for r in found} == {i: (prints[i], component[i]) for i in prints}


def test_gray_index_finds_every_close_pair():
    draw = np.random.default_rng(5)
    codes = draw.integers(0, 2**63, 60, dtype=np.uint64)
    near = codes ^ (np.uint64(1) << draw.integers(0, 64, 60, dtype=np.uint64))
    dense = codes[0] ^ (draw.integers(0, 2**6, 40, dtype=np.uint64) << np.uint64(20))
    codes = np.unique(np.concatenate([codes, near, dense]))
    index = simhash.GrayIndex(np.zeros(len(codes), np.int64), codes)
    found = {tuple(sorted((int(index.codes[a]), int(index.codes[b])))) for x, y in index.links(4) for a, b in zip(x, y)}
    assert found == {(int(a), int(b)) for a in codes for b in codes if a < b and (int(a) ^ int(b)).bit_count() <= 4}


def test_sentencepiece_equals_the_library(docs):
    frame, rows = docs
    data = tokenizer_file("piece_bpe_32k.model")
    wanted = library.SentencePieceProcessor(model_proto=data)
    both = sentencepiece.decoded(sentencepiece.encoded(frame, data), data).collect()
    assert len(both) == len(rows)
    for row in both:
        if row.text is None:
            assert row.token_ids is None and row.decoded is None
        else:
            assert row.token_ids == wanted.encode(row.text) and row.decoded == row.text
    once = sentencepiece.tokenized(frame, data)
    assert "text" not in once.columns and all(r.restored for r in once.collect())
    assert sorted((r.doc_id or 0, r.token_ids or []) for r in once.collect()) == sorted((r.doc_id or 0, r.token_ids or []) for r in both)
    odd = table(frame.sparkSession, [(1, "a\u2581b"), (2, "a b")], "doc_id long, text string")
    assert {r.doc_id: r.restored for r in sentencepiece.tokenized(odd, data).collect()} == {1: False, 2: True}


def test_sentencepiece_on_random_characters():
    data, draw = tokenizer_file("piece_bpe_32k.model"), random.Random(3)
    made = ["".join(draw.choice("aeinst the  ▁\n\tß你😀.,-=<s>012") for _ in range(draw.randrange(60))) for _ in range(800)]
    made += [" " * 40, "a" * 90, "<s> </s> <0x0A>", "=" * 33]
    got = sentencepiece.Pieces(data).encode(made)
    assert [np.frombuffer(g, "<i4").tolist() for g in got] == library.SentencePieceProcessor(model_proto=data).encode(made)


@pytest.mark.parametrize("letters", ["漢字文章數據庫中國人民大學生活", "abcdefghijklmnop", "▁ab\x00\U0001f600é"], ids=["chinese", "latin", "odd"])
def test_sentencepiece_on_texts_without_spaces(letters):
    data = tokenizer_file("piece_bpe_32k.model")
    model, table = library.SentencePieceProcessor(model_proto=data), sentencepiece.Pieces(data)
    draw = random.Random(4)
    some = ["".join(draw.choices(letters, k=k)) for k in (33, 50, 51, 700, 2100, 5000, 200_000)]
    assert [np.frombuffer(ids, "<i4").tolist() for ids in table.encode(some)] == [model.encode(t) for t in some]


def test_words_used_again_stay_encoded(monkeypatch):
    monkeypatch.setattr(sentencepiece, "CACHE_WORDS", 8)
    data = tokenizer_file("piece_bpe_32k.model")
    model, table = library.SentencePieceProcessor(model_proto=data), sentencepiece.Pieces(data)
    for text in ["the cat sat", "the dog ran off", "a cat and the dog", "the end", "the cat sat on the mat"]:
        assert np.frombuffer(table.encode([text])[0], "<i4").tolist() == model.encode(text)


def test_shards(docs):
    frame, rows = docs
    for shards in (1, 8):
        found = sharding.document_shards(frame, shards).collect()
        size = {i: len((t or "").encode()) + 1 for i, t in rows}
        assert {r.doc_id: r["size"] for r in found} == size
        share, most = sum(size.values()) / shards, max(size.values())
        for s in range(shards):
            own = [r for r in found if r.shard == s]
            assert sorted(r.slot for r in own) == list(range(len(own)))
            assert abs(sum(r["size"] for r in own) - share) <= most


def test_benchmark_hits(spark, docs):
    item = [f"w{i}" for i in range(20)]
    items = [(1, " ".join(item)), (2, "Short ITEM here"), (3, None), (4, "..."), (5, " ".join(item[5:19]))]
    made = [(1000, "a " * 9 + ", ".join(item[:14]).upper() + " b"), (1001, "x short, item HERE y"), (1002, " ".join(item[:12])), (1003, " ".join(item + item)), (None, "short item here")]
    rows = docs[1] + made
    split = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    wanted = {}
    for key, text in rows:
        words, hit, names = split(text), set(), set()
        for name, other in items:
            other = split(other)
            n = min(13, len(other))
            windows = {tuple(other[i : i + n]) for i in range(len(other) - n + 1)} if n else set()
            for i in range(len(words) - n + 1) if n else ():
                if tuple(words[i : i + n]) in windows:
                    hit |= set(range(i, i + n))
                    names.add(str(name))
        wanted[key] = (len(words), len(hit), sorted(names))
    frame = table(spark, rows)
    for limit in (300_000, 1):  # broadcast, and joined otherwise
        found = decontamination.benchmark_hits(frame, table(spark, items, "item_id long, text string"), broadcast_rows=limit).collect()
        assert {r.doc_id: (r.n_words, r.n_hit, r["items"]) for r in found} == wanted
    cut = decontamination.decontaminate(frame, table(spark, items, "item_id long, text string"), remove="spans").collect()
    assert {r.doc_id: r.text for r in cut}[1001] == "x y"
    kept = {r.doc_id for r in decontamination.decontaminate(frame, table(spark, items, "item_id long, text string")).collect()}
    assert kept == {k for k, (n, hit, _) in wanted.items() if not (hit and 20 * hit >= n)}


def test_benchmark_items_without_a_key_count(spark):
    known, nameless = (" ".join(f"{x}{i}" for i in range(15)) for x in "ab")
    items = table(spark, [(1, known), (None, nameless), (None, known)], "item_id long, text string")
    asked = table(spark, [(1, nameless), (2, known), (3, "something else")])
    found = {r.doc_id: (r.n_hit, r["items"]) for r in decontamination.benchmark_hits(asked, items).collect()}
    assert found == {1: (15, []), 2: (15, ["1"]), 3: (0, [])}
    assert [r.doc_id for r in decontamination.decontaminate(asked, items).collect()] == [3]


def test_benchmark_passages_in_capitals_beyond_ascii(spark):
    passage = "ΛΟΓΟΣ:ΝΟΜΟΣ " * 20
    found = decontamination.benchmark_hits(table(spark, [(1, passage), (2, passage.lower())]), table(spark, [("a", passage)], "item_id string, text string"))
    assert {r.doc_id: r.n_hit for r in found.collect()} == {1: 40, 2: 0}


def test_url_rules(spark):
    urls = [None, "", "no scheme", "http://WWW.Example.com/en/1?x", "https://a.example.com/en/", "https://a.example.com/en", "http://notexample.com", "http://x.net/fr/a#b", "http://net/es/", "http://com", "http://b.org?u=http://example.com/en/"]
    verdicts = [None, None, None, ("www.example.com/en/", "allow"), ("example.com/en/", "block"), ("com/", "allow"), None, ("net/fr/", "block"), ("net/es/", "block"), None, None]
    rules = spark.createDataFrame(URL_RULES, "action string, host string, path string")
    found = url_rules.judge_urls(table(spark, list(enumerate(urls)), "page_id long, url string"), rules).collect()
    assert {r.page_id: (r.rule, r.verdict) for r in found} == {i: v or (None, "allow") for i, v in enumerate(verdicts)}


def test_language_of_mixed_text(spark):
    known = [("the thing with that thought " * 3, "en"), ("der schöne Garten und die Straße " * 3, "de"), (None, "de"), ("nothing", None)]
    model = language.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    asked = [(1, "that thing with the thought"), (2, "und die schöne Straße"), (3, None), (4, "12 …"), (5, "the thing with that thought the thing und die schöne Straße der Garten und der Garten und die Straße")]
    found = {r.doc_id: r for r in language.identify(table(spark, asked), model).collect()}
    assert [found[i].lang for i in range(1, 6)] == ["en", "de", "und", "und", "de"]
    assert [(s.lang, s.first, s.end) for s in found[5].spans] == [("en", 0, 7), ("de", 7, 19)]
    assert found[3].score == 0 and 0 < found[5].score < 1


def test_rare_languages_are_learned(spark):
    known = [(f"common words number{i}", "en") for i in range(3000)] + [(f"σπάνιες λέξεις {i}", "el") for i in range(3)]
    model = language.learn_languages(spark.createDataFrame(known, "text string, lang string"), rows=20)
    assert model.langs == ["en", "el"]
    assert language.identify(table(spark, [(1, "λέξεις σπάνιες")]), model).first().lang == "el"


def test_two_hundred_languages(spark):
    draw = random.Random(3)
    words = {f"l{i:03}": ["".join(draw.choices("abcdefghijklmnopqrstuvwxyz", k=9)) for _ in range(8)] for i in range(200)}
    known = spark.createDataFrame([(" ".join(w), name) for name, w in words.items()], "text string, lang string")
    asked = [(i, " ".join(w[::-1])) for i, w in enumerate(words.values())]
    found = language.identify(table(spark, asked), language.learn_languages(known)).collect()
    assert {r.doc_id: r.lang for r in found} == dict(enumerate(words))


def test_language_of_text_without_spaces(spark):
    chinese, japanese = "今天天气很好我们去公园散步然后回家吃饭", "今日は天気がいいので公園を散歩してから家に帰ります"
    known = [("the thing with that thought", "en"), ("the thought of that thing", "en"), (chinese, "zh"), (japanese, "ja")]
    model = language.learn_languages(spark.createDataFrame(known, "text string, lang string"))
    asked = [(1, f"\u3000{chinese}。"), (2, f"「{japanese}」"), (3, f"《{chinese}》\n\u3000\u3000{chinese}"), (4, "“the—thought”"), (5, f"the thing with that thought{chinese}{chinese}"), (6, "\u0301the tho\u0301ught")]
    found = {r.doc_id: r for r in language.identify(table(spark, asked), model).collect()}
    assert [found[i].lang for i in range(1, 7)] == ["zh", "ja", "zh", "en", "zh", "en"]
    assert all(found[i].score == 1 for i in (1, 2, 3, 4, 6))
    assert [s.lang for s in found[5].spans] == ["en", "zh"]
    assert found[6].spans[0].end == 2


def test_toxicity_learns_and_its_gradient_is_right(spark):
    draw = random.Random(2)
    rows = []
    for i in range(400):  # made up: "grobnik" marks the toxic ones
        words = [draw.choice(WORDS) + draw.choice(WORDS) for _ in range(draw.randrange(5, 120))]
        if i % 4 == 0:
            words[draw.randrange(len(words))] = "grobnik"
        rows.append((i, " ".join(words), int(i % 4 == 0)))
    frame = spark.createDataFrame(rows, "doc_id long, text string, toxic int")
    model = toxicity.learn_toxicity(frame, frame.where("doc_id < 200"))
    scores = {r.doc_id: r.score for r in toxicity.toxicity(frame.unionByName(table(spark, [(-1, None)]), True), model).collect()}
    assert scores.pop(-1) == 0
    assert np.mean([(scores[i] >= 0.5) == (i % 4 == 0) for i in range(200, 400)]) > 0.97
    network, rng = toxicity.Network(3, 2), np.random.default_rng(0)
    network.weights = {k: v.astype(np.float64) for k, v in network.weights.items()}
    x, label = rng.normal(size=(5, 4, 3)), np.array([0.0, 1, 1, 0])
    real = np.arange(5)[:, None] < np.array([5, 3, 1, 4])

    def loss():
        p = toxicity.sigmoid(network.forward(x, real)[0])
        return -np.mean(label * np.log(p) + (1 - label) * np.log(1 - p))

    gradients, of_x = network.gradients(x, real, label)
    for name, gradient in [*gradients.items(), ("inputs", of_x)]:
        weight = (x if name == "inputs" else network.weights[name]).reshape(-1)
        for i in range(len(weight)):
            weight[i] += 1e-5
            up = loss()
            weight[i] -= 2e-5
            assert abs((up - loss()) / 2e-5 - np.ravel(gradient)[i]) < 1e-5, name
            weight[i] += 1e-5


@pytest.mark.parametrize("rows,scores", [([("fine", 0), ("good", 0), ("123", 1)], 0), ([("123", 0), ("bad", 1), ("worse", 1)], 1), ([("1", 0), ("2", 1)], 0)])
def test_toxicity_when_a_class_has_no_words(spark, rows, scores):
    docs = table(spark, [(i, t) for i, (t, _) in enumerate(rows)])
    model = toxicity.learn_toxicity(docs, table(spark, [(i, y) for i, (_, y) in enumerate(rows)], "doc_id long, toxic int"))
    assert {round(r.score) for r in toxicity.toxicity(table(spark, [(1, "any words")]), model).collect()} == {scores}


def test_token_counts_of_very_long_blanks(spark):
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, _ = token_counts.encoding_of(ranks, token_counts.PATTERN)
    for text in ["a" + " " * 20_000 + "b c", " \n" * 10_000 + "x", "x " + "\t" * 12_000, " " * 15_000 + "!" + "\u3000" * 11_000]:
        assert token_counts.encode(encoding, text, token_counts.PATTERN).tolist() == encoding.encode(text)
    rows = token_counts.section_tokens(table(spark, [(1, " " * 999_999), (2, "a b")]), ranks).collect()
    assert {r.doc_id: r.end for r in rows} == {1: 999_999, 2: 3}


def test_token_counts_of_sections(docs):
    frame, rows = docs
    ranks = tokenizer_file("byte_bpe_50k.tiktoken")
    encoding, size = token_counts.encoding_of(ranks, token_counts.PATTERN)
    for rule in ("first", "most"):
        found = token_counts.section_tokens(frame, ranks, mark=" ", rule=rule).collect()
        for key, text in rows:
            own, data = sorted((r for r in found if r.doc_id == key), key=lambda r: r.section), (text or "").encode()
            assert b"".join(data[r.first : r.end] for r in own) == data and [r.section for r in own] == list(range(len(own)))
            wanted, at = [0] * len(own), 0
            if len(own) > 500:
                assert sum(r.tokens for r in own) == len(encoding.encode_ordinary(text))
                continue
            for token in encoding.encode_ordinary(text or ""):
                held = [max(0, min(at + size[token], r.end) - max(at, r.first)) for r in own]
                wanted[next(i for i, h in enumerate(held) if h) if rule == "first" else held.index(max(held))] += 1
                at += size[token]
            assert [r.tokens for r in own] == wanted


def test_language_model(docs):
    frame, rows = docs
    learn = F.col("doc_id") % 3 != 0
    results = [{r.doc_id: r for r in language_model.text_scores(frame, learn, block_bytes=b).collect()} for b in (1 << 24, 20_000)]
    split = lambda t: re.findall(r"[^\x20\x09-\x0D]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or "")) + ["</s>"]
    words, pairs = {}, {}
    for key, text in rows:
        if key % 3:
            tokens = split(text)
            for a, b in zip(["</s>", *tokens], tokens):
                words[b], pairs[a, b] = words.get(b, 0) + 1, pairs.get((a, b), 0) + 1
    total = sum(words.values())
    root = lambda w: (words.get(w, 0) + 0.5) / (total + 0.5 * (len(words) + 1))

    def arc(a, b):
        seen = words.get(a, 0)
        doubt = language_model.DOUBT * seen**language_model.GROWTH
        return (pairs.get((a, b), 0) + doubt * root(b)) / (seen + doubt) if seen else root(b)

    assert sum(arc("the", w) for w in [*words, "never seen"]) == pytest.approx(1)
    for found in results:
        for key, text in rows:
            tokens, r = split(text), found[key]
            assert (r.n_tokens, r.n_known, r.train_tokens) == (len(tokens), sum(t in words for t in tokens), total)
            assert r.base_score == pytest.approx(sum(np.log10(root(t)) for t in tokens))
            assert r.score == pytest.approx(sum(np.log10(arc(a, b)) for a, b in zip(["</s>", *tokens], tokens)))


def test_neighbours(spark):
    rng = np.random.default_rng(4)
    points = np.concatenate([rng.normal(size=(900, 8)) * rng.uniform(0.5, 2, (900, 1)), np.ones((100, 8))]).astype(np.float32)
    rows = [(i, p.tolist()) for i, p in enumerate(points)] + [(2000, None), (2020, [0.0] * 8), (2040, [float("nan")] * 8), (2060, [None] * 8)]
    frame = spark.createDataFrame(rows, "vec_id long, embedding array<float>")
    found = {}
    for r in neighbours.nearest(frame, F.col("vec_id") % 20 == 0, 10, leaf_rows=64).orderBy("rank").collect():
        found.setdefault(r.query_id, []).append(r.vec_id)
    scores, hits = points.astype(np.float64) @ points.T.astype(np.float64), []
    assert sorted(found) == list(range(0, 1000, 20))
    for query, ids in found.items():
        best = sorted((i for i in range(1000) if i != query), key=lambda i: (-round(scores[query, i], 9), i))[:10]
        assert len(ids) == 10
        hits.append(len(set(ids) & set(best)) / 10)
    assert np.mean(hits) >= 0.9
    few = neighbours.nearest(frame.where("vec_id < 4"), F.col("vec_id") == 0, 10).collect()
    assert len(few) == 3


def test_neighbours_of_short_vectors(spark):
    rng = np.random.default_rng(6)
    points = rng.normal(size=(8000, 16)) * rng.lognormal(0, 0.5, (8000, 1))
    short = np.argsort((points**2).sum(1))[:200]
    frame = spark.createDataFrame([(i, p.tolist()) for i, p in enumerate(points)], "vec_id long, embedding array<double>")
    found = {}
    for r in neighbours.nearest(frame, F.col("vec_id").isin(short.tolist()), 10, leaf_rows=32).collect():
        found.setdefault(r.query_id, set()).add(r.vec_id)
    scores = points[short] @ points.T
    scores[np.arange(len(short)), short] = -np.inf
    assert np.mean([len(found[q] & set(np.argsort(-own)[:10].tolist())) / 10 for q, own in zip(short.tolist(), scores)]) >= 0.95


def test_empty_tables(spark):
    none, ranks, model = table(spark, []), tokenizer_file("byte_bpe_50k.tiktoken"), tokenizer_file("piece_bpe_32k.model")
    items, vectors = table(spark, [], "item_id long, text string"), table(spark, [], "vec_id long, embedding array<float>")
    labelled = none.withColumn("lang", F.lit("en")).withColumn("toxic", F.lit(1))
    made = [
        simhash.near_duplicates(none), sharding.document_shards(none), decontamination.benchmark_hits(none, items), sentencepiece.encoded(none, model), token_counts.section_tokens(none, ranks),
        language_model.text_scores(none, F.lit(True)), neighbours.nearest(vectors, F.lit(True), 3), language.identify(none, language.learn_languages(labelled)),
        toxicity.toxicity(none, toxicity.learn_toxicity(none, labelled)), url_rules.judge_urls(table(spark, [], "page_id long, url string"), spark.createDataFrame(URL_RULES, "action string, host string, path string")),
    ]
    assert [f.count() for f in made] == [0] * len(made)


def test_hosts_with_very_many_dots_are_judged(spark):
    # made-up hosts
    rules = spark.createDataFrame([("block", "example.com", "/en/"), ("allow", "www.example.com", "/en/"), ("block", "net", "/")], "action string, host string, path string")
    pages = spark.createDataFrame([(1, "http://" + "a." * 50_000 + "example.com/en/x"), (2, "http://net/"), (3, "http://" + "." * 50_000 + "/en/")], "page_id long, url string")
    found = {r.page_id: (r.rule, r.verdict) for r in url_rules.judge_urls(pages, rules).collect()}
    assert found == {1: ("example.com/en/", "block"), 2: ("net/", "block"), 3: (None, "allow")}
