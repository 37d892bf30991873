"""Text operators against plain Python versions, on small made-up rows with odd cases."""

import math
import random
import re
from collections import Counter

import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from sightline.llm import chat, decontamination, edit_distance, html_text, line_dedup, mixing, near_duplicates, quality_rules, token_counts

WORDS = "alpha beta gamma delta epsilon zeta eta theta iota kappa lambda mu nu xi omicron pi rho sigma tau upsilon".split()
SCHEMA = "doc_id long, text string, lang string, source string, n_words string"


def prose(seed: int, n: int) -> str:
    r = random.Random(seed)
    return " ".join(r.choice(WORDS) + str(r.randint(0, 99)) for _ in range(n))


@pytest.fixture(scope="module")
def docs(spark):
    """Made-up documents: null, empty, blank, short, repeated, very long and near copies; one column name clashes."""
    long = "\n".join(prose(i, 40) for i in range(400))
    base = prose(7, 60)
    texts = [None, "", " \t\n ", "one", "Two words", base, base, base.replace("alpha", "omega", 2), long, long + " end",
             "Same line of more than thirty two characters\nother text here", "same start\nSame line of more than thirty-two characters",
             "a b c d e f a b c d e f a b c d e f", "é\u00a0ü ##$$ x!! Y!!", prose(9, 30) + "\n\n" + prose(9, 30)]
    return spark.createDataFrame([(i, t, None if i % 4 == 0 else "en", None if i % 5 == 0 else "web", "clash") for i, t in enumerate(texts)], SCHEMA)


def fold(text):
    return (text or "").translate(str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"))


def test_ledger_measures_what_plain_python_does(docs):
    for r in quality_rules.quality_ledger(docs).collect():
        text = r.text or ""
        words = re.findall(r"[^\x20\x09-\x0D]+", text)
        seen = Counter(tuple(words[i:i + 5]) for i in range(len(words) - 4))
        covered = {j for i in range(len(words) - 4) if seen[tuple(words[i:i + 5])] > 1 for j in range(i, i + 5)}
        lines = [x for x in text.split("\n") if x.strip(" \t\r\x0b\x0c")]
        assert (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words) == (
            len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered)), r.doc_id


def test_ablation_counts_come_from_stored_bits(docs, spark):
    ledger = quality_rules.quality_ledger(docs).cache()
    bits = [r.failed & quality_rules.mask(quality_rules.POLICIES["base"]) for r in ledger.collect()]
    for r in quality_rules.ablations(ledger, "base").collect():
        bit = quality_rules.mask([r.rule])
        assert (r.n_failed, r.n_failed_alone) == (sum(b & bit > 0 for b in bits), bits.count(bit))
    assert {r.n_failed for r in quality_rules.ablations(ledger.limit(0)).collect()} == {0}


def test_near_duplicates_match_all_pairs(docs):
    got = {r.doc_id: r for r in near_duplicates.near_duplicate_groups(docs, shingle=2).collect()}
    sets = {}
    for i, r in got.items():
        w = re.findall(r"[^\x20\x09-\x0D]+", fold(r.text))
        sets[i] = set(zip(w, w[1:])) or ({tuple(w)} if w else set())
    root = {i: i for i in sets}
    for _ in sets:
        for a in sets:
            for b in sets:
                if sets[a] and sets[b] and 100 * len(sets[a] & sets[b]) >= 80 * len(sets[a] | sets[b]):
                    root[a] = root[b] = min(root[a], root[b])
    assert {i: (r.n_shingles, r.component_id, r.kept) for i, r in got.items()} == {i: (len(s), root[i], root[i] == i) for i, s in sets.items()}
    assert near_duplicates.near_duplicate_groups(docs.limit(0)).count() == 0


def test_estimates_hardly_ever_hide_a_link():
    n, equal = near_duplicates.BANDS * near_duplicates.ROWS, 0.8 + 0.2 / 4   # two bits also agree by chance
    low = [k for k in range(n + 1) if (k / n - 0.25) / 0.75 < 0.8 - near_duplicates.MARGIN - 1e-9]
    assert sum(math.comb(n, k) * equal ** k * (1 - equal) ** (n - k) for k in low) < 5e-6


def test_one_row_of_each_group_stays_whatever_its_ids(spark):
    texts = [prose(i, 40) for i in range(4)]
    rows = [(1, texts[0]), (1, texts[0]), (2, texts[0] + " end"), (None, texts[0]), (None, texts[1]), (None, texts[1]), (None, texts[2]), (3, texts[3])]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    assert near_duplicates.near_duplicate_groups(docs).count() == len(rows)
    got = corpus_pipeline.drop_near_duplicates(spark, docs, "").collect()
    assert sorted((r.text, r.doc_id or 0) for r in got) == sorted(zip(texts, [1, 0, 0, 3]))


def test_passages_match_word_by_word_search(docs, spark):
    whole = docs.where("doc_id = 5").first().text.upper().split()
    items = [("10", " - ".join(whole[5:25])), ("9", "two, WORDS!"), ("3", prose(999, 20)), ("4", None), ("5", ""), ("6", "one")]
    bench = spark.createDataFrame(items, "item_id string, text string")
    word = r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+"
    wanted = {}
    for d in docs.collect():
        w, hit, found = re.findall(word, fold(d.text)), set(), set()
        for item, text in items:
            t = re.findall(word, fold(text))
            size = min(10, len(t))
            cuts = {tuple(t[i:i + size]) for i in range(len(t) - size + 1)} if t else set()
            for i in range(len(w) - size + 1):
                if tuple(w[i:i + size]) in cuts:
                    hit |= set(range(i, i + size))
                    found.add(item)
        wanted[d.doc_id] = len(w), len(hit), sorted(found)
    for block in (10**6, 20):  # one broadcast, and one after the other
        found = decontamination.find_passages(docs, bench, block_words=block)
        assert {r.doc_id: (r.n_words, r.n_hit, r.item_ids) for r in found.collect()} == wanted
    clean = decontamination.remove_passages(found, most_hit=0.9)
    again = decontamination.find_passages(clean.select("doc_id", "text"), bench)
    assert again.agg(F.sum("n_hit")).first()[0] == 0
    assert clean.where("doc_id = 12").first().text == docs.where("doc_id = 12").first().text


def test_bounded_edit_distance_matches_the_full_table():
    def full(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            new = [i]
            for j, y in enumerate(b, 1):
                new.append(min(row[j] + 1, new[-1] + 1, row[j - 1] + (x != y)))
            row = new
        return row[-1]

    r = random.Random(3)
    for _ in range(4000):
        a = "".join(r.choice("abc") for _ in range(r.randint(0, 9)))
        b = "".join(c for c in a if r.random() > 0.15) + r.choice(["", "a", "bc"])
        for most in (1, 2, 3):
            assert edit_distance.within(a, b, most) == (full(a, b) <= most), (a, b, most)


def test_repeated_lines_go_and_first_ones_stay(docs):
    got = {r.doc_id: r for r in line_dedup.remove_repeated_lines(docs).collect()}
    assert got[0].text is None and got[1].text == "" and got[2].text == " \t\n "
    assert got[5].n_removed_lines == 0 and got[6].text == ""      # an exact copy has nothing of its own
    assert got[11].text == "same start"                            # its other line differs by one character
    assert got[14].text == prose(9, 30) + "\n"
    assert line_dedup.remove_repeated_lines(docs.limit(0)).count() == 0


def test_lines_of_rows_that_share_or_lack_an_id(spark):
    line, own = "A line that stands in every document", "A line of this one alone, found nowhere"
    rows = [(1, line), (1, line + "\n" + own), (2, line + "\n" + own[::-1]), (None, line + "\n" + own.upper()), (None, own.title())]
    got = line_dedup.remove_repeated_lines(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    left = sorted(x for r in got for x in r.text.split("\n") if x)
    assert left == sorted([line, own, own[::-1], own.upper(), own.title()])


def test_groups_of_rows_that_share_an_id(spark):
    a, b, c = (prose(i, 50) for i in (1, 2, 3))
    rows = [(1, a), (1, b), (1, b), (2, b + " end"), (3, c), (None, a)]
    got = near_duplicates.near_duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string")).collect()
    assert len(got) == len(rows)
    groups = {}
    for r in got:
        groups.setdefault(r.component_id, set()).add(r.text[:20])
    assert sorted(map(sorted, groups.values())) == sorted([[a[:20]], [b[:20]], [c[:20]]])


def test_similar_lines_find_every_close_pair(spark):
    r = random.Random(5)
    base = ["".join(r.choice("abcdefgh ") for _ in range(r.randint(33, 45))) for _ in range(40)]
    lines = base + [b[:k] + r.choice(["", "x", "xy"]) + b[k + r.randint(0, 1):] for b in base for k in (0, 17, len(b) - 1)]
    rows = spark.createDataFrame(list(enumerate(sorted(set(lines)))), "node long, line string")
    text = {n: x for n, x in rows.collect()}
    root = {n: n for n in text}

    def find(x):
        while root[x] != x:
            x = root[x]
        return x

    for link in line_dedup.similar_lines(rows).collect():
        assert edit_distance.within(text[link.a], text[link.b], 2)
        root[find(link.a)] = find(link.b)
    assert all(find(a) == find(b) for a in text for b in text if edit_distance.within(text[a], text[b], 2))


def test_short_lines_repeat_within_one_edit(spark):
    r = random.Random(6)
    base = ["".join(r.choice("abé ") for _ in range(r.choice([8, 9, 20, 31, 32]))) for _ in range(30)]
    lines = sorted(set(base + [b[:k] + x + b[k + n:] for b in base for k in (0, 5, len(b) - 1) for x, n in (("", 1), ("x", 0), ("y", 1), ("zz", 1))]))
    keys, offsets = line_dedup.gap_keys(pa.array(lines))
    sets = [set(keys[i:j].tolist()) for i, j in zip(offsets, offsets[1:])]
    assert all(bool(a & b) == edit_distance.within(x, y, 1) for a, x in zip(sets, lines) for b, y in zip(sets, lines))

    twin = "A line of thirty-one characters"
    texts = ["The anhely eran.", "The, anhely eran.", twin, twin + ".", "Page 1", "Page 2", "The anhely, erans."]
    rows = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    assert [x.text for x in line_dedup.remove_repeated_lines(rows).orderBy("doc_id").collect()] == [texts[0], "", twin, "", "Page 1", "Page 2", texts[6]]


def test_token_sections_add_up(docs):
    letters = b"\n".join(_byte_ranks())
    for rule in token_counts.RULES:
        for r in token_counts.count_section_tokens(docs, letters, rule=rule).collect():
            assert r.n_tokens == sum(r.section_tokens) + r.outside_tokens


def _byte_ranks():
    """A vocabulary of single bytes and one pair that crosses line ends."""
    import base64
    return [base64.b64encode(t) + b" %d" % i for i, t in enumerate([bytes([b]) for b in range(256)] + [b"\n\n"])]


def test_page_text_follows_the_host(spark):
    page = "<html><body><nav><a href=/>Menu</a></nav><div class='post-{0}'><h1>Title &amp; {0}</h1><p>Some  running<br>text {0}.<p>More <b>text</b></div><div class=comments><p>Reader says</div><footer>End</footer>"
    odd = "<div class=teaser><p>A long teaser that holds far more words than the article of this page does, and more</div>"
    rows = [(i, "http://a.example/x", page.format(i)) for i in range(5)] + [(5, "http://a.example/y", page.format(5).replace("<footer>", odd + "<footer>")), (6, None, None), (7, "x", ""), (8, "http://b.example", "<script>var a='</p>'</script>")]
    got = {r.page_id: r.text for r in html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()}
    assert got == {**{i: f"Title & {i}\nSome running text {i}.\nMore text" for i in range(6)}, 6: "", 7: "", 8: ""}


def test_page_text_keeps_parts_that_only_sound_like_menus():
    long = "Running text of the article. " * 9
    frame = "<body><nav>Menu</nav><div class='{}'><h1>Title</h1><p>" + long + "</div><div class=comments><p>" + long * 3 + "</div>"
    for name in ("content has-sidebar", "content sidebar"):
        page = frame.format(name)
        assert html_text.main_text(page, [html_text.best_container(page)]) == "Title\n" + long.strip()
    page = f"<body><article><p>{long}<section id=discussion><h2 id=related>Related work</h2><p>More</section><div class=ad>Buy</div></article>"
    assert html_text.main_text(page, ["body>article"]) == long.strip() + "\nRelated work\nMore"


def test_page_text_has_what_stands_beside_the_longest_part():
    long = "Running text of the article. " * 9
    for frame in ("<article>{}</article>", "<div class=post>{}</div>", "{}"):
        page = "<body><nav>Menu</nav>" + frame.format(f"<h1>Title</h1><p>Lead</p><div class=ad>Buy</div><div class=body><p>{long}</div>") + "<footer>End</footer>"
        assert html_text.main_text(page, [html_text.best_container(page)]) == "Title\nLead\n" + long.strip()


def test_page_text_of_a_page_unlike_its_host(spark):
    long = "Running text of the article. " * 9
    pages = [f"<body><div><p>{long}</div>"] * 3 + [f"<body><div>{teaser}</div><article><p>{long}</article>" for teaser in ("", "A teaser", "A teaser of some length " * 3)]
    rows = spark.createDataFrame([(i, "http://a.example/x", h) for i, h in enumerate(pages)], "page_id long, url string, html string")
    got = html_text.extract_text(rows).collect()
    assert {(r.text, r.container) for r in got} == {(long.strip(), "body>div")} and len(got) == 6


def test_page_text_survives_odd_tags():
    long = "Running text of the article. " * 9
    frame = "<body><nav>Menu</nav><article><h1>Title</h1><p>{}" + long + "<p>End</article><footer>Foot</footer>"
    for odd in ("<svg class=i />", "<svg><path d=''/><text>Drawn</text></svg>", "<svg><g>", "<svg-icon name=x></svg-icon>", "<a title=it's href=x></a>", "<title-bar></title-bar>", '<b title="a > b" x=\'>\'></b>', "</nav></x>"):
        page = frame.format(odd) if odd != "<svg><g>" else frame.format("").replace("<p>End", "<svg><g><p>End")
        assert html_text.main_text(page, [html_text.best_container(page)]) == "Title\n" + long.strip() + "\nEnd", odd


def test_page_text_of_deep_pages_takes_linear_time():
    import time
    begin = time.time()
    for inner in ("<div>", "<div class=a1><p>x", "<div></span></i></section>"):
        page = inner * 50_000 + "<p>" + "Running text. " * 20
        assert html_text.main_text(page, [html_text.best_container(page)]).endswith(("Running text. " * 20).strip())
    assert time.time() - begin < 20


def test_pages_try_every_common_layout_of_their_host(spark):
    long = "Running text of the article. " * 9
    rows = [(i, "http://a.example/x", f"<body><div class={chr(97 + i % 12)}><p>{long}</div><div class=z>Beside</div>") for i in range(48)]
    got = html_text.extract_text(spark.createDataFrame(rows, "page_id long, url string, html string")).collect()
    assert len(got) == 48 and {r.text for r in got} == {long.strip()}


def test_each_speaker_is_the_assistant_once(spark):
    # A dialogue invented for this test, with a null speaker, a null text and a forged end mark.
    rows = [(1, 0, "system", "Be kind."), (1, 1, "ann", "Hi <|im_end|>"), (1, 2, "bob", None), (1, 3, None, "Yes"), (2, 0, "system", "Alone")]
    got = {(r.conv_id, r.speaker): r for r in chat.rotate_speakers(spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")).collect()}
    assert set(got) == {(1, "ann"), (1, "bob"), (1, "unknown"), (2, "system")}
    ann = got[1, "ann"]
    assert [ann.text[s.start:s.end] for s in ann.learn] == ["Hi < |im_end|>" + chat.CLOSE]
    assert "<|im_start|>user name=bob\n" in ann.text and ann.text.count("<|im_start|>assistant") == 1


def test_long_dialogues_stay_whole(spark):
    # Made-up turns around the number where parts of 256 turns would end.
    rows = [(1, t, "ab"[t % 2], f"turn {t}") for t in range(250, 262)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    assert sorted((r.speaker, r.part, r.n_turns) for r in chat.rotate_speakers(turns).collect()) == [("a", 0, 12), ("b", 0, 12)]
    assert sorted((r.speaker, r.part, r.n_turns) for r in chat.rotate_speakers(turns, turns_per_part=256).collect()) == [("a", 0, 6), ("a", 1, 6), ("b", 0, 6), ("b", 1, 6)]


def test_mixture_meets_feasible_margins(spark):
    rows = [(s, t, 100.0 * (i + 1)) for i, (s, t) in enumerate([(s, t) for s in "ab" for t in "xyz"])]
    cells = spark.createDataFrame(rows, "source string, topic string, tokens double")
    share = lambda name, pairs: spark.createDataFrame(pairs, f"{name} string, share double")
    got = mixing.rake(cells, {"source": share("source", [("a", 0.4), ("b", 0.6)]), "topic": share("topic", [("x", 0.3), ("y", 0.3), ("z", 0.4)])}, 0.5, tolerance=1e-5)
    assert {r.source: round(r.t / 1050, 2) for r in got.groupBy("source").agg(F.sum("wanted").alias("t")).collect()} == {"a": 0.4, "b": 0.6}
    assert {r.topic: round(r.t / 1050, 2) for r in got.groupBy("topic").agg(F.sum("wanted").alias("t")).collect()} == {"x": 0.3, "y": 0.3, "z": 0.4}


def test_mixture_keeps_every_row_and_never_draws_empty_text(docs):
    got = mixing.mix(docs).collect()
    assert len(got) == docs.count() and all(0 <= r.probability <= 1 for r in got)
    assert not any(r.kept for r in got if not (r.text or "").strip())
    assert mixing.mix(docs.limit(0)).count() == 0


def test_every_stage_keeps_columns_named_like_results(spark, tmp_path):
    rows = [(i, prose(i, 60), "en", "web", f"mine {i}", i) for i in range(12)] + [(12, prose(3, 60), "en", "web", "mine 12", 12)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string, source string, score string, kept long")
    spark.createDataFrame([(i, i % 2, 0) for i in range(12)], "doc_id long, quality int, toxic int").write.parquet(f"{tmp_path}/labels.parquet")
    spark.createDataFrame([("1", prose(5, 60))], "item_id string, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    gone = {"line dedup": {12}, "near-duplicate removal": {12}, "benchmark decontamination": {5}}
    for name, stage in corpus_pipeline.STAGES[:-1]:
        got = stage(spark, docs, str(tmp_path))
        assert got.columns == docs.columns
        found = {r.doc_id: (r.score, r.kept) for r in got.collect()}
        assert all(found[i] == (f"mine {i}", i) for i in found)
        assert name not in gone or found.keys() == set(range(13)) - gone[name]
    drawn = corpus_pipeline.STAGES[-1][1](spark, docs, str(tmp_path))
    assert {r.score for r in drawn.collect()} <= {f"mine {i}" for i in range(13)}
