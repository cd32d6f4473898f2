"""Each operator against a plain version of itself, on small odd tables and on an empty one."""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter, defaultdict

import numpy as np
from tokenizers import Tokenizer

from feedlens.llm import bpe, exact_dedup, license_scan, line_dedup, ngram_join, quality_classifier, quality_rules, source_mixing
from tests.llm.conftest import TEXTS

WORD = re.compile(r"[^\x20\x09-\x0D]+")
LOWER = str.maketrans("ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def bag(df) -> Counter:
    return Counter(tuple(r) for r in df.collect())


def test_near_copies_get_one_component(docs, no_docs):
    sets = []
    for _, text in TEXTS:
        words = WORD.findall((text or "").translate(LOWER))
        sets.append({tuple(words[k : k + 4]) for k in range(max(1, len(words) - 3))} if words else set())
    group = list(range(len(sets)))
    for i, a in enumerate(sets):
        for j, b in enumerate(sets[:i]):
            if a and b and 100 * len(a & b) >= 85 * len(a | b):
                group = [group[j] if g == group[i] else g for g in group]
    want = Counter()
    for (doc, _), shingles, own in zip(TEXTS, sets, group):
        ids = [d for (d, _), s, g in zip(TEXTS, sets, group) if g == own and s and d is not None]
        want[doc, len(shingles), min(ids) if shingles else doc] += 1
    assert bag(ngram_join.jaccard_components(docs)) == want
    assert ngram_join.jaccard_components(no_docs).count() == 0


def test_exact_copies_keep_the_largest_id(docs, no_docs):
    groups = defaultdict(list)
    for doc, text in TEXTS:
        groups[(text or "").translate(LOWER)].append(doc)
    want = Counter()
    for text, ids in groups.items():
        keep = max((i for i in ids if i is not None), default=None)
        want.update((i, keep, len(ids), i == keep, hashlib.sha256(text.encode()).hexdigest()) for i in ids)
    assert bag(exact_dedup.exact_duplicates(docs)) == want
    assert bag(exact_dedup.exact_duplicates(docs, bucket_texts=1)) == want  # many small buckets
    assert exact_dedup.exact_duplicates(no_docs).count() == 0


def test_directory_splits_only_full_buckets():
    texts = np.array([1, 1, 0, 0, 9, 1, 40, 0])  # in eight cells, by the first three bits
    assert exact_dedup.bucket_depths(texts, 10).tolist() == [1, 1, 1, 1, 2, 2, 5, 3]


def test_a_very_frequent_text_is_one_group(spark):
    """Half of all rows hold one text, the others one or two copies."""
    table = spark.range(6000).selectExpr("id as doc_id", "case when id % 2 = 0 then 'Same' else string(id div 3) end as text").repartition(5)
    texts = {i: "same" if i % 2 == 0 else str(i // 3) for i in range(6000)}
    sizes, keep = Counter(texts.values()), {t: i for i, t in texts.items()}
    found = exact_dedup.exact_duplicates(table, bucket_texts=20).collect()
    assert {r["doc_id"]: (r["keep_id"], r["group_size"]) for r in found} == {i: (keep[t], sizes[t]) for i, t in texts.items()}
    assert len(found) == 6000


def test_quality_rules_on_odd_texts(docs, no_docs):
    rows = {(r["doc_id"], r["n_words"]): r for r in quality_rules.quality_rules(docs).collect()}
    assert rows[5, 0]["base_failed"] and not rows[5, 0]["kept"]
    repeated = rows[13, 240]
    assert (repeated["n_repeat_words"], repeated["n_dup_lines"], repeated["base_failed"]) == (240, 1, True)
    assert not rows[4, 120]["base_failed"] and rows[4, 120]["kept"] is not None
    assert quality_rules.quality_rules(no_docs).count() == 0


def test_ordinary_texts_of_any_script_are_kept(spark):
    texts = {
        "el": """Όλοι οι άνθρωποι γεννιούνται ελεύθεροι και ίσοι στην αξιοπρέπεια και τα δικαιώματα. Είναι προικισμένοι με λογική και
        συνείδηση, και οφείλουν να συμπεριφέρονται μεταξύ τους με πνεύμα αδελφοσύνης. Κάθε άνθρωπος δικαιούται να επικαλείται όλα τα
        δικαιώματα και όλες τις ελευθερίες που προκηρύσσει η παρούσα Διακήρυξη, χωρίς καμία απολύτως διάκριση, ειδικότερα ως προς τη φυλή""",
        "vi": """Tất cả mọi người sinh ra đều được tự do và bình đẳng về nhân phẩm và quyền lợi. Mọi con người đều được tạo hoá ban cho
        lý trí và lương tâm và cần phải đối xử với nhau trong tình anh em. Mọi người đều được hưởng tất cả những quyền và tự do""",
        "ru": """Все люди рождаются свободными и равными в своем достоинстве и правах. Они наделены разумом и совестью и должны поступать
        в отношении друг друга в духе братства. Каждый человек должен обладать всеми правами и всеми свободами, провозглашенными настоящей
        Декларацией, без какого бы то ни было различия, как то в отношении расы, цвета кожи, пола, языка, религии""",
        "pl": """Wszyscy ludzie rodzą się wolni i równi pod względem swej godności i swych praw. Są oni obdarzeni rozumem i sumieniem i
        powinni postępować wobec innych w duchu braterstwa. Każdy człowiek posiada wszystkie prawa i wolności zawarte w niniejszej
        Deklaracji bez względu na różnice rasy, koloru, płci, języka, wyznania, poglądów politycznych i innych przekonań""",
    }
    junk = " ".join(f"{a}{b}" for a in "#*$%&|<>" for b in "~^=+@!?;")  # made up for the test
    rows = [(k, text, lang) for k, (name, text) in enumerate(texts.items()) for lang in (name, None)] + [(9, junk, None), (9, junk, "el")]
    found = quality_rules.quality_rules(spark.createDataFrame(rows, "doc_id long, text string, lang string")).collect()
    assert not any(r["base_failed"] for r in found)
    assert all(r["kept"] == (r["doc_id"] != 9) for r in found)


def test_license_phrases_and_notices(docs, no_docs):
    rows = {r["doc_id"]: r for r in license_scan.scan_licenses(docs).collect()}
    row = rows[16]
    assert (row["n_words"], row["n_base"], row["first_word"], row["last_word"]) == (11, 2, 1, 5)
    assert (row["base_labels"], row["labels"], row["score"]) == ("cc-by-nc,mit", "cc-by-nc,mit", 1.0)
    assert (rows[5]["labels"], rows[5]["score"], rows[5]["first_word"]) == ("", 0.0, None)
    assert license_scan.scan_licenses(no_docs).count() == 0


def test_automaton_finds_the_longest_runs():
    automaton = license_scan.TemplateAutomaton([("a", "one two three four five"), ("b", "three four six")])
    text = license_scan._hashes(["zero two three four six one two"])[0]
    assert [(end, size) for end, size, _ in automaton.matches(text, 2)] == [(3, 3), (4, 3), (6, 2)]


def test_bpe_agrees_with_the_public_library(docs, no_docs):
    library = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json"))
    found = bpe.decode(bpe.encode(docs.select("doc_id", "text")))
    want = Counter()
    for doc, text in TEXTS:
        want[doc, tuple(library.encode(text or "", add_special_tokens=False).ids), text or ""] += 1
    assert Counter((r["doc_id"], tuple(r["ids"]), r["text"]) for r in found.collect()) == want
    assert bpe.decode(bpe.encode(no_docs)).count() == 0


def test_later_similar_lines_are_removed(spark, no_docs):
    texts = [(1, "a b c d e\n\na b c d e f"), (2, "e d c b a\nx y"), (3, None), (4, "x  y\nz"), (5, "a b c d e f g h\n" * 2)]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    removed = line_dedup.later_matches(rows)
    assert {r[0]: (r[1], r[2]) for r in removed.collect()} == {1: (2, [2]), 2: (2, [0]), 3: (0, []), 4: (2, [0]), 5: (2, [1])}
    left = {r[0]: r[1] for r in line_dedup.without_lines(rows, removed).collect()}
    assert left == {1: "a b c d e\n", 2: "x y", 3: None, 4: "z", 5: "a b c d e f g h\n"}
    assert line_dedup.later_matches(no_docs).count() == 0


def test_texts_that_share_an_id_lose_only_their_own_lines(spark):
    texts = [(None, "a b c\nd e f"), (None, "g h i\nj k l\na b c"), (1, "m n o\na b c"), (1, "a b c\np q r")]
    rows = spark.createDataFrame(texts, "doc_id long, text string")
    left = Counter(line for r in line_dedup.without_lines(rows, line_dedup.later_matches(rows)).collect() for line in r["text"].split("\n"))
    assert left == Counter(["a b c", "d e f", "g h i", "j k l", "m n o", "p q r"])


def test_mix_comes_near_its_targets(spark, docs, no_docs):
    texts = spark.range(600).selectExpr("id as doc_id", "repeat('w ', cast(1 + id % 50 as int)) as text", "case when id % 3 > 0 then string(id % 3) end as source")
    rows = source_mixing.mix_sources(texts).collect()
    taken, target = Counter(), {}
    for r in rows:
        taken[r["doc_id"] % 3] += r["taken"]
        target[r["doc_id"] % 3] = r["target"]
        assert r["taken"] <= 3 * r["size"]
    assert all(abs(taken[s] - target[s]) <= 50 for s in target)
    assert sorted(rows) == sorted(source_mixing.mix_sources(texts.repartition(7)).collect())
    assert source_mixing.mix_sources(docs).count() == len(TEXTS) and source_mixing.mix_sources(no_docs).count() == 0


def test_targets_stop_at_three_times_the_size():
    assert source_mixing.source_targets([10, 100, 100], [5, 2, 1], 3) == [30, 120, 60]


def test_classifier_separates_what_the_labels_do(spark, docs, no_docs):
    rows = spark.range(400).selectExpr("id as doc_id", "concat(case when id % 2 = 0 then 'plain words here ' else 'JUNK$$ ### ' end, id) as text")
    labels = rows.selectExpr("doc_id", "cast(doc_id % 2 = 0 as int) as quality")
    scored = quality_classifier.score_with_labels(rows, labels).collect()
    assert all(r["predicted"] == (r["doc_id"] + 1) % 2 for r in scored if r["held_out"])
    assert quality_classifier.score_with_labels(docs, labels.limit(0)).count() == len(TEXTS)
    assert quality_classifier.score_with_labels(no_docs, labels).count() == 0


def test_license_phrases_equal_a_plain_search(spark):
    """Made-up texts around the three phrases, with repeats, overlaps, case, symbols and other letters."""
    phrases = {"under the mit license": "mit", "apache license version 2": "apache-2", "cc by nc": "cc-by-nc"}
    choose, parts = random.Random(3), "under the mit license apache version 2 cc by nc MIT License, CC-BY-NC (2) é".split()
    texts = [" ".join(choose.choices([*parts, *phrases], k=choose.randrange(40))) for _ in range(200)] + ["see the MIT license text", None, ""]
    table = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    for row in license_scan.scan_licenses(table).collect():
        words = re.findall(r"[^\x00-\x2F\x3A-\x60\x7B-\x7F]+", (texts[row["doc_id"]] or "").translate(LOWER))
        places = [(at, label) for phrase, label in phrases.items() for at in range(len(words)) if words[at : at + len(phrase.split())] == phrase.split()]
        starts = sorted(at for at, _ in places)
        assert (row["n_words"], row["n_base"], row["base_labels"]) == (len(words), len(places), ",".join(sorted({label for _, label in places})))
        assert (row["first_word"], row["last_word"]) == ((starts[0], starts[-1]) if starts else (None, None))
        assert {label for _, label in places} <= set(row["labels"].split(",")) and 0 <= row["score"] <= 1


def test_columns_with_the_operators_own_names_stay(spark):
    rows = [(1, "a b c\nx y z w v", "one", 7, [5]), (2, "q\nx y z w v", "two", 8, [6]), (None, "q", "three", 9, None)]
    table = spark.createDataFrame(rows, "doc_id long, text string, key string, copies int, removed array<int>")
    cleaned = line_dedup.without_lines(table, line_dedup.later_matches(table)).collect()
    # A null id comes first, so its line stays and the second document keeps nothing.
    assert sorted(tuple(r) for r in cleaned if r["doc_id"]) == [(1, rows[0][1], "one", 7, [5]), (2, "", "two", 8, [6])]
    decoded = bpe.decode(bpe.encode(table, text="key"), text="text")
    assert decoded.columns.count("text") == 1 and {r["text"] for r in decoded.collect()} == {"one", "two", "three"}


def test_rows_that_repeat_an_id_do_not_multiply_near_copies(spark):
    """Two near copies, each stored forty times under one id."""
    words = [f"w{k}" for k in range(100)]
    texts = [" ".join(words), " ".join([*words, "end"])]
    table = spark.createDataFrame([(n % 2, texts[n % 2]) for n in range(80)], "doc_id long, text string").repartition(8)
    assert bag(ngram_join.jaccard_components(table)) == Counter({(0, 97, 0): 40, (1, 98, 0): 40})
