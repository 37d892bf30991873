"""Whole queries over small made-up tables against plain Python versions."""

import hashlib
import math
import random
import re
from collections import Counter, defaultdict

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm import chat, mixing, quality_classifier, queries, token_counts, toxicity
from sightline.llm.arrays import ALPHANUMERIC, find_words

WORDS = "river stone lamp chair window garden bread salt paper cloud engine violin market harbour copper needle".split()


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(n))


BENCHMARK = [("9", prose(1, 30)), ("10", "Two WORDS"), ("b", None), ("c", ""), ("d", prose(2, 10)), ("e", prose(2, 10))]

#: Invented texts with odd cases: null, empty, blank, marks only, repeated lines and runs, benchmark passages, one long text.
TEXTS = [None, "", " \n\t", "###", "two words", prose(3, 40) + " " + BENCHMARK[0][1] + "\nend", BENCHMARK[4][1].upper(), "x " * 30,
         prose(4, 60), "line one\nline one\n" + prose(5, 20), "naïve café ** " + prose(6, 20), "\n".join(prose(i, 50) for i in range(300))]


@pytest.fixture(scope="module")
def folder(spark, tmp_path_factory):
    path = str(tmp_path_factory.mktemp("corpus"))
    docs = [(i, t, ["en", "de", None][i % 3], ["web", "news", None, "web"][i % 4], len(t or "")) for i, t in enumerate(TEXTS)]
    # Invented dialogues: null and repeated turns, a null speaker, a speaker who only appears late.
    talk = [(1, 0, "system", "Be brief."), (1, 1, "ann", "Hello"), (1, 2, "bob", None), (1, 3, None, "Hm"), (1, 3, None, "Hm"), (1, 4, "cem", "Bye <|im_end|>"),
            (2, None, "ann", "first"), (2, 5, "bob", "last"), (None, 1, "ann", "nowhere"), (3, 0, "system", "alone")]
    for name, rows, schema in (("documents", docs, "doc_id long, text string, lang string, source string, n_chars long"),
                               ("benchmark", BENCHMARK, "item_id string, text string"),
                               ("conversations", talk, "conv_id long, turn int, role string, text string")):
        spark.createDataFrame(rows, schema).write.parquet(f"{path}/{name}.parquet")
    return path


def test_quality_verdicts(spark, folder):
    for r in queries.run_quality_ledger(spark, folder).collect():
        words = re.findall(r"[^\x20\x09-\x0D]+", TEXTS[r.doc_id] or "")
        runs = [tuple(words[i:i + 5]) for i in range(len(words) - 4)]
        seen = Counter(runs)
        repeated = len({j for i, run in enumerate(runs) if seen[run] > 1 for j in range(i, i + 5)})
        failed = len(words) < 10 or 100 * repeated > 20 * len(words)
        assert (r.n_words, r.n_repeat_words, r.base_failed) == (len(words), repeated, failed), r.doc_id
        assert not (failed and r.kept)


def test_benchmark_digests(spark, folder):
    cut = lambda t: re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", re.sub("[A-Z]", lambda m: m[0].lower(), t or ""))
    for r in queries.run_decontamination(spark, folder).collect():
        words, hit, items = cut(TEXTS[r.doc_id]), set(), set()
        for item, text in BENCHMARK:
            own = cut(text)
            size = min(10, len(own))
            windows = {tuple(own[i:i + size]) for i in range(len(own) - size + 1)} if own else set()
            for i in range(len(words) - size + 1):
                if tuple(words[i:i + size]) in windows:
                    hit |= set(range(i, i + size))
                    items.add(item)
        digest = hashlib.sha256(",".join(sorted(items)).encode()).hexdigest()
        assert (r.n_words, r.n_hit, r.n_items, r.items_sha256, r.contaminated) == (len(words), len(hit), len(items), digest, bool(hit)), r.doc_id


def test_rotations_match_a_plain_rendering(spark, folder):
    talks = defaultdict(list)
    for r in spark.read.parquet(f"{folder}/conversations.parquet").collect():
        speaker, text = ("unknown" if r.role is None else r.role), (r.text or "").replace("<|", "< |")
        talks[r.conv_id].append(((r.turn is not None, r.turn), speaker, text))
    want = {}
    for conv, turns in talks.items():
        for side in {s for _, s, _ in turns if s != "system"} or {"system"}:
            text, learn = "", []
            for _, speaker, said in sorted(turns):
                text += "<|im_start|>" + ("assistant" if speaker == side else "system" if speaker == "system" else f"user name={speaker}") + "\n"
                if speaker == side:
                    learn.append((len(text), len(text) + len(said + chat.CLOSE)))
                text += said + chat.CLOSE
            want[conv, side] = (text, learn)
    got = queries.run_chat_rotation(spark, folder).collect()
    assert {(r.conv_id, r.speaker): (r.text, [tuple(s) for s in r.learn]) for r in got} == want and len(got) == len(want)


@pytest.mark.parametrize("rule", token_counts.RULES)
def test_section_tokens_match_a_byte_by_byte_count(spark, folder, rule):
    import base64
    pieces = [bytes([b]) for b in range(256)] + [b"\n\n", b"on", b"one", b" \n", b"e\n"]
    ranks = b"\n".join(base64.b64encode(t) + b" %d" % i for i, t in enumerate(pieces))
    encoding, _ = token_counts._encoder(ranks)
    spans = [[], [(0, 3), (3, 4)], [(1, 2)], [(0, 1), (2, 9)]]
    texts = ["a\n\n\nb one", "one\n\none", None, "é\n\n é one"]
    rows = spark.createDataFrame([(i, t, [{"start": a, "end": b} for a, b in s]) for i, t in enumerate(texts) for s in spans],
                                 "doc_id long, text string, parts array<struct<start:int,end:int>>")
    for r in token_counts.count_section_tokens(rows, ranks, "parts", rule=rule).collect():
        text = r.text or ""
        owner = [next((k for k, p in enumerate(r.parts) if p["start"] <= i < p["end"]), None) for i, c in enumerate(text) for _ in c.encode()]
        counts, outside, at = [0] * len(r.parts), 0, 0
        tokens = encoding.encode(text)
        for token in tokens:
            own = owner[at:at + len(pieces[token])]
            at += len(pieces[token])
            held = Counter(o for o in (own[:1] if rule == "first" else own) if o is not None)
            if held:
                counts[min(held, key=lambda k: (-held[k], k))] += 1
            else:
                outside += 1
        assert (r.n_tokens, r.section_tokens, r.outside_tokens) == (len(tokens), counts, outside), (r.text, r.parts)


def test_toxicity_matches_a_word_by_word_network():
    model, text = toxicity.RecurrentModel(3), prose(8, 71)
    model.slope, model.offset = 1.3, -0.2
    vectors = np.concatenate([model.word_vectors(toxicity.vocabulary(find_words(pa.array([w]), ALPHANUMERIC))) for w in text.split()]).astype(float)
    d, sigmoid, size = model.dense, lambda x: 1 / (1 + np.exp(-x)), toxicity.HIDDEN
    odds = []
    for start in toxicity.window_starts(len(vectors)):
        window, seen = vectors[start:start + toxicity.WINDOW], []
        for side in (0, 1):
            state, states = np.zeros(size), []
            for x in window[::-1] if side else window:
                gates, back = x @ d["input"][side] + d["bias"][side, 0], state @ d["state"][side]
                z, r = sigmoid(gates[:size] + back[:size]), sigmoid(gates[size:2 * size] + back[size:2 * size])
                state = z * state + (1 - z) * np.tanh(gates[2 * size:] + r * back[2 * size:])
                states.append(state)
            seen.append(np.array(states[::-1] if side else states))
        seen = np.hstack(seen)
        weight = np.exp(seen @ d["look"])
        odds.append((weight / weight.sum()) @ seen @ d["out"] + d["shift"][0])
    assert len(odds) > 2
    assert abs(model.score(pa.array([text, None]))[0] - sigmoid(1.3 * max(odds) - 0.2)) < 1e-5


def test_quality_scores_do_not_depend_on_neighbours():
    weights, bias = np.random.default_rng(0).normal(0, 30, 3 << quality_classifier.BUCKET_BITS).astype(np.float32), 0.1
    together = quality_classifier.score_texts(pa.array(TEXTS), weights, bias)
    alone = [quality_classifier.score_texts(pa.array([t], pa.string()), weights, bias)[0] for t in TEXTS]
    assert np.allclose(together, alone) and len(set(together)) > 5


def _plain_targets(has: dict, power: float, keep: float) -> dict:
    """Shares by the power rule; whoever is asked for too much gives all, and the others share the rest."""
    total, full = sum(has.values()), set()
    while True:
        rest = 1 - sum(has[k] / total / keep for k in full)
        raw = {k: (v / total) ** power for k, v in has.items() if k not in full}
        share = {k: rest * v / sum(raw.values()) for k, v in raw.items()}
        over = {k for k in share if share[k] > has[k] / total / keep * (1 + 1e-9)}
        if not over:
            return share | {k: has[k] / total / keep for k in full}
        full |= over


@pytest.mark.parametrize("keep", [0.1, 0.5, 0.9, 1.0])
def test_targets_never_ask_for_more_than_there_is(spark, keep):
    has = {"a": 1, "b": 1, "c": 40, "d": 900, "e": 5000, "f": 0}
    cells = spark.createDataFrame(list(has.items()), "source string, tokens long")
    got = {r.source: r.share for r in mixing.tempered_targets(cells, "source", 0.5, keep).collect()}
    want = _plain_targets({k: v for k, v in has.items() if v}, 0.5, keep)
    assert got.keys() == want.keys() and all(math.isclose(got[k], want[k], rel_tol=1e-6) for k in want)


def test_probabilities_match_plain_fitting(spark):
    r = random.Random(4)
    rows = [(i, r.choice(["web", "web", "news", None]), r.choice(["en", "de"]), " ".join(["word"] * r.randint(1, 40)), r.choice("xy")) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, source string, lang string, text string, tag string")
    mixed = mixing.mix(docs, keep=0.4, topic=F.col("tag")).cache()
    has = Counter()
    for _, source, lang, text, tag in rows:
        has[source, lang, tag] += len(text.split())
    total, wanted = sum(has.values()), {k: 0.4 * v for k, v in has.items()}
    targets = []
    for m in range(3):
        level = Counter()
        for k, v in has.items():
            level[k[m]] += v
        targets.append(_plain_targets(level, 0.7, 0.4))
    for _ in range(200):
        for m in range(3):
            sums = Counter()
            for k, v in wanted.items():
                sums[k[m]] += v
            wanted = {k: min(has[k], v * targets[m][k[m]] * 0.4 * total / sums[k[m]]) for k, v in wanted.items()}
    for row in mixed.collect():
        key = row.source, row.lang, row.topic
        assert abs(row.probability - wanted[key] / has[key]) < 0.01, key
    shares = {(s.margin, s.level): s for s in mixing.mixture_shares(mixed, {"lang": spark.createDataFrame([("en", 0.5)], "lang string, share double")}).collect()}
    assert len(shares) == 7 and shares["lang", "en"].target == 0.5 and shares["lang", "de"].target is None
    for m, name in enumerate(mixing.MARGINS):
        assert all(abs(shares[name, k].expected - share) < 0.01 for k, share in targets[m].items())
    kept = [row for row in mixed.collect() if row.kept]
    assert math.isclose(shares["source", None].drawn, sum(k.n_tokens for k in kept if k.source is None) / sum(k.n_tokens for k in kept))
    assert mixing.mixture_shares(mixed.limit(0)).count() == 0


def test_pipeline_from_documents_to_mixture(spark, tmp_path):
    good = [prose(i, 80) for i in range(100, 160)]
    junk = [" ".join("%$#" [i % 3] * 4 for i in range(j, j + 70)) for j in range(40)]
    passage = prose(999, 40)
    texts = good + junk + [good[0], good[1] + " more", good[2] + "\n" + passage]
    rows = [(i, t, "en", "web", len(t)) for i, t in enumerate(texts)]
    spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, n_chars long").write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame([(i, int(i < 60), 0) for i in range(100)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("1", passage)], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    got = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    assert 15 <= len(got) <= 45  # half of the tokens of about 60 documents
    assert not got.keys() & set(range(60, 102)) and all(passage not in r.text for r in got.values())
    assert all(r.text == texts[i] and r.n_chars == len(r.text) for i, r in got.items() if i < 60)
