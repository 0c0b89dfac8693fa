"""The text operators against plain versions, over odd texts made up for these tests."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pytest
import tiktoken

from dailycast.llm import boilerplate, bpe, chat, decontamination, licenses, personal_data, quality, repeats
from dailycast.llm import similarity, toxicity
from tests.llm import plain

ITEMS = [(1, "a b c d e f"), (2, "word"), (3, None), (None, "same text"), (4, "e a b c d e a b c d e f"), (5, " .,")]


def by_text(frame, docs, *columns):
    """{text: values} for documents whose ids are used once."""
    texts = {r["doc_id"]: r["text"] for r in docs.collect()}
    return {texts[r["doc_id"]]: tuple(r[c] for c in columns) for r in frame.collect() if r["doc_id"] not in (None, 3, 4)}


def store(spark, tmp_path, **tables):
    for name, df in tables.items():
        df.write.parquet(f"{tmp_path}/{name}.parquet")
    return str(tmp_path)


def test_benchmark_passages(spark, odd_docs, tmp_path, monkeypatch):
    items = spark.createDataFrame(ITEMS, "item_id bigint, text string")
    folder = store(spark, tmp_path, documents=odd_docs, benchmark=items)
    for pass_chars in (10**6, 8):
        monkeypatch.setattr(decontamination, "PASS_CHARS", pass_chars)
        found = decontamination.benchmark_contamination(spark, folder)
        got = by_text(found, odd_docs, "n_words", "n_hit", "n_items", "items_sha256", "contaminated")
        usable = [(i, t) for i, t in ITEMS if i is not None]
        assert got == dict(zip(got, plain.contamination(got, usable)))


def test_license_places_and_notices(spark, odd_docs, tmp_path):
    notice = spark.createDataFrame(
        [(90, "Released under the MIT license. CC-BY cc by; GNU General Public License", "en", "s", 1)], odd_docs.schema
    )
    docs = odd_docs.union(notice)
    found = licenses.license_scan(spark, store(spark, tmp_path, documents=docs))
    got = by_text(found, docs, "n_words", "n_base", "first_word", "last_word", "base_labels")
    assert got == {t: plain.license_places(t) for t in got}
    assert "mit-notice" in found.where("doc_id = 90").first()["labels"]


def test_template_needs_its_mandatory_words():
    automaton = licenses.TokenAutomaton("use of {{1..2}} is free [[of charge]] for all")
    matches = lambda text: automaton.find(text.encode().split())
    assert matches("the use of this code is free for all") == [(1, 9)]
    assert matches("use of it is free of charge for all") == [(0, 9)]
    assert not matches("use of is free for all") and not matches("use of a b c is free for all")


def test_quality_counts(spark, odd_docs, tmp_path):
    found = quality.quality_rule_report(spark, store(spark, tmp_path, documents=odd_docs))
    names = ("n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "base_failed")
    got = by_text(found, odd_docs, *names)
    assert got == {t: plain.quality_counts(t) for t in got}
    assert found.where("kept AND base_failed").count() == 0


def test_personal_data(spark, odd_docs, tmp_path):
    # Invented addresses and numbers.
    texts = ["a.b+c@d-e.fr.uk x@y z@@w.com a@b.c@d.e", "1.2.3.4.5.6.7.8 999.1.1.1 0010.1.1.1", "4111 1111 1111 1111",
             "+1 (555) 123-4567 +12", "IBAN DE89 3704 0044 0532 0130 00 THE END"]
    docs = odd_docs.union(spark.createDataFrame([(50 + i, t, "", "", 0) for i, t in enumerate(texts)], odd_docs.schema))
    found = personal_data.personal_data_report(spark, store(spark, tmp_path, documents=docs))
    got = by_text(found, docs, "base_sha256")
    want = {t: plain.personal_spans(t) for t in got if len(t or "") < 1000}
    listed = {t: plain.sha(",".join(f"{k}:{a}:{b}" for k, a, b in s)) for t, s in want.items()}
    assert {t: got[t][0] for t in want} == listed
    assert "iban:5:32" in found.where("doc_id = 54").first()["spans"]


def test_tokens_equal_those_of_a_tokenizer_library(spark, odd_docs, tmp_path):
    pattern = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
    library = tiktoken.Encoding("test", pat_str=pattern, mergeable_ranks=bpe.vocabulary(), special_tokens={})
    found = bpe.token_round_trip(spark, store(spark, tmp_path, documents=odd_docs))
    got = by_text(found, odd_docs, "n_tokens", "ids_sha256", "decoded_sha256")
    for text, values in got.items():
        ids = library.encode_ordinary(text or "")
        digest = hashlib.sha256(np.array(ids, "<u4").tobytes()).hexdigest()
        assert values == (len(ids), digest, plain.sha(text or ""))


def near_copies(seed):
    """Invented texts: copies of one text with a few words changed, others that share its middle, and unlike ones."""
    rng = random.Random(seed)
    base = [f"w{rng.randrange(500)}" for _ in range(150)]
    texts = []
    for i in range(60):
        words = list(base)
        for _ in range(rng.choice([0, 0, 1, 2, 3, 5])):
            words[rng.randrange(150)] = f"edit{rng.randrange(8)}"
        texts.append(" ".join(words))
        ends = [[f"e{rng.randrange(10**6)}" for _ in range(rng.randrange(60))] for _ in "ab"]
        texts.append("\n".join(map(" ".join, (ends[0], base[30 : 30 + rng.randrange(45, 70)], ends[1]))))
    texts += ["er " * 200, "er " * 90, "x y", "X y", "", None]
    return list(enumerate(texts))


@pytest.mark.parametrize("seed", [1, 2])
def test_repeats_and_groups_equal_plain_ones(spark, tmp_path, seed):
    docs = near_copies(seed)
    folder = store(spark, tmp_path, documents=spark.createDataFrame(docs, "doc_id bigint, text string"))
    cut = {r[0]: tuple(r)[1:] for r in repeats.repeated_passage_removal(spark, folder).collect()}
    assert cut == plain.without_repeats(docs)
    groups = {r[0]: tuple(r)[1:] for r in similarity.similar_document_groups(spark, folder).collect()}
    assert groups == plain.linked_groups(docs)


def test_one_document_of_each_group_stays(spark, odd_docs):
    kept = similarity.keep_one_of_each_group(odd_docs)
    assert kept.columns == odd_docs.columns
    texts = [r["text"] for r in kept.collect()]
    assert texts.count("same text twice") == 1 and texts.count("word") == 1 and "no id" in texts


def test_widespread_lines_stay_once(spark):
    rows = [(i, f"own line {i}\nshared by all\n\nshared by few {i // 9}", f"site{i}") for i in range(27)]
    rows += [(None, None, None), (40, "", "site1"), (41, "shared by all", None)]
    cut = boilerplate.drop_widespread_lines(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    got = {r["doc_id"]: (r["text"], r["n_removed"]) for r in cut.collect()}
    assert got[0] == (rows[0][1], 0) and got[5] == ("own line 5\n\nshared by few 0", 1)
    assert got[None] == (None, 0) and got[40] == ("", 0) and got[41] == ("", 1) and len(got) == 30


def test_toxicity_learns_terms_and_spares_quotations(spark):
    # Invented insults in made-up sentences.
    calm = ["the cat sat on the warm mat today", "we met at the old bridge near town", "rain fell all day on the hills"]
    rows = [(f"{c} {n}", 0) for n in range(30) for c in calm] + [(f"you blorfus {c} {n}", 1) for n in range(30) for c in calm]
    model = toxicity.learn_toxicity(spark.createDataFrame([*rows, (None, 0), ("x", None)], "text string, toxic int"))
    tried = ["you blorfus", "you blorfuss indeed", 'a word like "blorfus" is rude', "a calm day", "", None]
    docs = spark.createDataFrame(list(enumerate(tried)), "doc_id int, text string")
    scores = [r["score"] for r in toxicity.score_toxicity(docs, model).orderBy("doc_id").collect()]
    assert scores[0] > 0.5 > max(scores[2:]) and scores[1] > scores[3]


@pytest.mark.parametrize("part_turns", [1024, 2])
def test_roles_are_repaired_at_least_cost(spark, part_turns):
    # Made-up chat turns.
    roles = {1: ["user", "assistant"], 2: ["user", "user", "assistant"], 3: ["assistant", "user"], 4: ["user", None, "bot"],
             5: ["system", "system", "user", "assistant", "system"]}
    rows = [(c, i, r, f"t{i}") for c, rs in roles.items() for i, r in enumerate(rs)] + [(1, 0, "user", "t0")]
    turns = spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")
    found = chat.repair_roles(turns, part_turns).collect()
    text, cost = ({r["conv_id"]: r[c] for r in found} for c in ("rendered", "cost"))
    assert len(found) == len(roles)
    assert text[1] == "<|user|>\nt0<|end|>\n<|assistant|>\nt1<|end|>\n"
    assert text[2] == "<|user|>\nt0\nt1<|end|>\n<|assistant|>\nt2<|end|>\n"
    assert cost == {1: 0, 2: 1, 3: 3, 4: 2, 5: 3}


def test_a_conversation_is_one_row_however_its_turns_are_numbered(spark):
    # Made-up chat turns.
    rows = [(1, 1022 + i, role, f"t{i}") for i, role in enumerate(["user", "assistant"] * 2)] + [(1, None, "system", "be kind")]
    found = chat.repair_roles(spark.createDataFrame(rows, "conv_id int, turn int, role string, text string")).collect()
    assert [(r["n_turns"], r["cost"], len(r["actions"])) for r in found] == [(5, 0, 5)]
    assert found[0]["rendered"].startswith("<|system|>\nbe kind<|end|>\n<|user|>\nt0") and found[0]["rendered"].endswith("t3<|end|>\n")


def least_cost(roles):
    """The least cost of repairing ``roles``, by trying every way to write every turn."""
    least = 10**9
    ways = list(itertools.product(["system", "user", "assistant"], ["new", "merge", "system", "user", "assistant"]))
    for plan in itertools.product(ways, repeat=len(roles)):
        written, cost = [], 0
        for role, (new, how) in zip(roles, plan):
            if new != role:
                cost += (2 if role in ("system", "user", "assistant") else 1) + 3 * (new == "system")
            if how == "merge":
                cost += 1 if written[-1:] == [new] else 10**9
                continue
            if how != "new":
                cost += 3
                written.append(how)
            written.append(new)
        turns = written[written[:1] == ["system"] :]
        if all(t == ("user", "assistant")[i % 2] for i, t in enumerate(turns)):
            least = min(least, cost)
    return least


def test_repairs_cost_no_more_than_any_other():
    for n in (1, 2, 3):
        for roles in itertools.product(["system", "user", "assistant", None], repeat=n):
            assert min(cost for cost, _ in chat.cheapest(list(roles), "start").values()) == least_cost(roles), roles


def test_the_lexicon_takes_every_term_with_evidence(spark):
    # Invented insults.
    terms = [f"zorb{chr(97 + i // 26)}{chr(97 + i % 26)}x" for i in range(620)]
    rows = [(" ".join(terms), 1)] * 5 + [("a calm day by the sea", 0)] * 60
    learned = toxicity.learn_terms(spark.createDataFrame(rows, "text string, toxic int"))
    assert set(learned) == set(terms)


def test_misspelled_terms_are_those_one_edit_away():
    rng = random.Random(4)
    words = ["".join(rng.choice("abc") for _ in range(rng.randrange(3, 9))) for _ in range(400)]
    weights = {w: 1.0 + i for i, w in enumerate(words[:60])}
    lexicon = toxicity.Lexicon(weights)
    edits = lambda w: {w[:i] + c + w[i + k :] for i in range(len(w) + 1) for k in (0, 1) for c in ("", *"abc")}
    for word in words:
        near = [weights[w] for w in edits(word) if w in weights] if len(word) >= toxicity.SHORTEST_MISSPELLED else []
        want = (weights[word], False) if word in weights else (max(near), True) if near else None
        assert lexicon.match(word) == want, word


def test_lines_near_the_threshold_are_counted_exactly(spark):
    rows = [(100 * n + i, f"on {n} sites\nown {n} {i}", f"site{i}") for n in (9, 10, 11) for i in range(n)]
    rows += [(5000 + i, "on 9 sites", "site0") for i in range(20)]
    docs = spark.createDataFrame([(*r, "mine", "too") for r in rows], "doc_id int, text string, source string, gone string, row string")
    cut = {r["doc_id"]: r for r in boilerplate.keep_own_lines(docs).collect()}
    assert all(("on" in cut[i]["text"]) == (i < 1000 or i in (1000, 1100)) for i in cut if i < 5000)
    assert len(cut) == len(rows) and {(r["gone"], r["row"]) for r in cut.values()} == {("mine", "too")}


def test_empty_tables(spark, no_docs, tmp_path):
    items, labels = (spark.createDataFrame([], s) for s in ("item_id bigint, text string", "doc_id bigint, toxic int"))
    turns = spark.createDataFrame([], "conv_id bigint, turn bigint, role string, text string")
    folder = store(spark, tmp_path, documents=no_docs, benchmark=items, labels=labels, conversations=turns)
    for job in (
        decontamination.benchmark_contamination, licenses.license_scan, toxicity.toxicity_scores,
        repeats.repeated_passage_removal, quality.quality_rule_report, similarity.similar_document_groups,
        personal_data.personal_data_report, boilerplate.boilerplate_removal, bpe.token_round_trip, chat.chat_training_texts,
    ):
        assert job(spark, folder).count() == 0


def test_pipeline_keeps_columns_and_round_trips(spark):
    import corpus_pipeline

    out = corpus_pipeline.run(spark, os.path.join(os.environ["TEST_DATA_DIR"], "odd"))
    assert out.columns[:5] == ["doc_id", "text", "lang", "source", "n_chars"]
    assert out.count() > 0 and out.where("NOT round_trip").count() == 0


def test_pipeline_stages_leave_columns_with_clashing_names_alone(spark, tmp_path):
    import corpus_pipeline

    names = ["n_removed", "row", "gone", "n_words", "hit_items", "hit_spans", "first", "kept", "document"]
    words = "the old bridge near the town is where we all met on that warm day and it was a good walk home".split()
    rows = [(i, " ".join(words[i:] + words[:i]) + f". Then number {i} left.", "en", f"s{i}", 0, *names) for i in range(6)]
    docs = spark.createDataFrame([*rows, rows[0]], "doc_id int, text string, lang string, source string, n_chars bigint, "
                                 + ", ".join(f"{c} string" for c in names))
    items = spark.createDataFrame([(1, "no document has these ten words in this very order at all")], "item_id int, text string")
    folder = store(spark, tmp_path, benchmark=items)
    for name, stage in corpus_pipeline.STAGES[:-1]:
        kept = stage(spark, docs, folder)
        assert kept.columns == docs.columns and kept.count() > 0, name
        assert {tuple(r[c] for c in names) for r in kept.collect()} == {tuple(names)}, name
        assert stage(spark, docs.limit(0), folder).count() == 0, name
    own = docs.withColumnsRenamed({"row": "ids", "gone": "round_trip"})
    encoded = corpus_pipeline.token_encoding(spark, own, folder)
    assert encoded.where("round_trip AND own_ids = 'row' AND own_round_trip = 'gone'").count() == 7
