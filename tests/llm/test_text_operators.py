"""Text operators against brute force, the tokenizers library and exact round trips.

All texts, chats and personal data in this file are made up for the tests.
"""

from __future__ import annotations

import hashlib
import os
import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from retailscope.llm import bpe, chat, language, mixing, ngram_join, quality, simhash, suffix_dedup, surrogates, url_rules

WORDS = "the of and cat dog house river stone green walks over under bright night day".split()


def prose(seed: int, n: int) -> str:
    rng = random.Random(seed)
    return " ".join(rng.choice(WORDS) + str(rng.randrange(30)) * (rng.random() < 0.5) for _ in range(n))


@pytest.fixture(scope="module")
def documents(spark):
    texts = [None, "", " \n ", "one", "two words", prose(1, 300), prose(1, 300), prose(1, 290), prose(2, 8000), "a " * 900]
    texts += [prose(s, 60) for s in range(3, 9)] + ["é" * 500, prose(1, 150) + prose(9, 150)]
    rows = [(i, t, "s" + str(i % 3) if i % 7 else None, "clash", -1) for i, t in enumerate(texts)]
    return spark.createDataFrame(rows, "doc_id long, text string, source string, tokens string, kept int").cache()


def texts_of(documents) -> dict[int, str]:
    return {r["doc_id"]: r["text"] or "" for r in documents.collect()}


def test_tokens_equal_the_library_and_decode_alike(spark, documents):
    from tokenizers import Tokenizer

    name = "word_bpe_49k.json"
    tokenizer = Tokenizer.from_file(os.path.join(os.environ["TOKENIZER_DIR"], name))
    file = bpe.read_tokenizer(name)
    for row in bpe.decode(bpe.encode(documents, file), file).collect():
        ids = tokenizer.encode(row["text"] or "", add_special_tokens=False).ids
        assert row["tokens"] == ids
        assert row["decoded"] == tokenizer.decode(ids, skip_special_tokens=False)
    encoder = bpe.WordTrieEncoder(file)
    rng = random.Random(3)
    odd = ["".join(rng.choice("aabeht's .,1É\n🙂Σ<|endoftext|>") for _ in range(50)) for _ in range(300)] + ["x<|endoftext|>y"]
    assert encoder.encode(odd).to_pylist() == [e.ids for e in tokenizer.encode_batch(odd, add_special_tokens=False)]


def test_similar_documents_equal_brute_force(documents):
    sets = {}
    for i, text in texts_of(documents).items():
        w = text.encode().lower().split()
        sets[i] = {tuple(w[k : k + 5]) for k in range(max(1, len(w) - 4))} if w else set()
    near = {i: {j for j in sets if j != i and sets[i] and 100 * len(sets[i] & sets[j]) >= 80 * len(sets[i] | sets[j])} for i in sets}
    for row in ngram_join.similar_documents(documents).collect():
        reached, edge = {row["doc_id"]}, [row["doc_id"]]
        while edge:
            edge = [j for i in edge for j in near[i] if j not in reached]
            reached.update(edge)
        assert (row["n_shingles"], row["component_id"], row["n_links"]) == (
            len(sets[row["doc_id"]]), min(reached), len(near[row["doc_id"]]),
        )


def test_removed_repeats_equal_brute_force(documents):
    data = {i: t.encode() for i, t in texts_of(documents).items()}
    length = 60
    starts = Counter(b[k : k + length] for b in data.values() for k in range(len(b) - length + 1))
    for row in suffix_dedup.remove_repeats(documents, length).collect():
        own = data[row["doc_id"]]
        covered = np.zeros(len(own), bool)
        for k in range(len(own) - length + 1):
            if starts[own[k : k + length]] > 1:
                covered[k : k + length] = True
        assert bytes(row["kept"]) == bytes(b for b, c in zip(own, covered) if not c)
        assert row["n_removed"] == covered.sum()


def test_repeats_are_removed_whatever_the_doc_ids(spark):
    shared, other = prose(11, 40), prose(12, 40)
    # Ids are missing or name two texts; each shared part is in two rows.
    rows = [(None, "A" * 9 + shared), (None, shared + "B" * 9), (5, "C" * 9 + other), (5, "D" * 30), (6, other + "E" * 9)]
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    kept = sorted(bytes(r["kept"]).decode() for r in suffix_dedup.remove_repeats(docs, 60).collect())
    assert kept == ["A" * 9, "B" * 9, "C" * 9, "D" * 30, "E" * 9]


def test_tables_written_on_the_way_hold_few_slices_and_no_texts(spark, tmp_path, monkeypatch):
    shared = prose(13, 200)
    # Ids are missing or repeated; only two of the rows share a part.
    rows = [(None, "A" + shared), (7, shared + "B")] + [(7, prose(i, 200)) for i in range(100, 140)]
    spark.createDataFrame(rows, "doc_id long, text string").repartition(3).write.parquet(f"{tmp_path}/documents.parquet")
    written, stage = {}, suffix_dedup.storage.stage_table

    def watched(df, name):
        written[name] = stage(df, name)
        return written[name]

    monkeypatch.setattr(suffix_dedup.storage, "stage_table", watched)
    found = suffix_dedup.without_repeats(spark, str(tmp_path)).collect()
    assert sorted(r["n_bytes"] - r["n_removed"] for r in found if r["n_removed"]) == [1, 1]
    assert len(found) == len(rows)
    assert not any("text" in df.columns for df in written.values())
    assert written["slice-contents"].count() < written["text-slices"].count() / 4


def test_quality_measures_and_ablation(documents):
    judged = quality.ledger(documents)
    for row in judged.collect():
        w = (row["text"] or "").split()
        triples = Counter(zip(w, w[1:], w[2:]))
        repeated = {i + k for i in range(len(w) - 2) if triples[tuple(w[i : i + 3])] > 1 for k in range(3)}
        assert (row["n_words"], row["n_repeat_words"]) == (len(w), len(repeated))
        assert bool(row["failed"] & 1) == (len(w) < 50)
    alone = {r["rule"]: r for r in quality.ablation(judged, "base").collect()}
    assert alone["few_words"]["failed"] == judged.where("n_words < 50").count()


def test_mix_is_repeatable_and_near_its_targets(spark):
    rows = [(i, prose(i, 20 + i % 40), ["a", "b", None][i % 17 % 3]) for i in range(1500)] + [(1500, None, "a")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    mixed = mixing.mix(docs).toPandas().sort_values("doc_id").reset_index(drop=True)
    again = mixing.mix(docs.repartition(5)).toPandas().sort_values("doc_id").reset_index(drop=True)
    assert mixed.equals(again) and (mixed.taken <= 3 * mixed["size"]).all()
    by = mixed.groupby("source_size").agg(target=("target", "first"), taken=("taken", "sum"))
    assert np.allclose(by.taken, by.target, atol=60) and np.isclose(by.target.sum(), mixed["size"].sum())


def test_mix_takes_documents_in_proportion_to_their_preference(spark):
    # Every text has ten words, and the only source may repeat: its budget is all its words.
    rows = [(i, "w " * 10, "a", [1.0, 2.0, 5.0, 0.0, None][i % 5]) for i in range(400)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string, liked double").cache()
    runs = 6
    taken = np.zeros(5)
    for seed in range(runs):
        mixed = mixing.mix(docs, seed=seed, preference="liked").toPandas()
        assert abs(mixed.taken.sum() - 4000) <= 10 and mixed.copies.max() <= 3
        taken += mixed.groupby(mixed.doc_id % 5).copies.mean().to_numpy()
    # 5 copies in all for each five documents: the limit of 3 for the most liked, the other 2 as 1 to 2.
    assert np.allclose(taken / runs, [2 / 3, 4 / 3, 3, 0, 0], atol=0.08)


def test_repeated_rows_and_rows_without_doc_id_pass_the_corpus_stages(spark):
    rows = [(7, prose(1, 80), "a")] * 6 + [(7, prose(2, 80), "a"), (None, prose(1, 80), "a")]
    rows += [(None, prose(3, 80), "b")] * 2 + [(None, prose(4, 80), "b"), (9, None, "b"), (9, None, "b")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, source string")
    kept = [tuple(r) for r in corpus_pipeline.near_duplicates(spark, docs, "").collect()]
    assert Counter(kept) == Counter([rows[0], rows[6], rows[8], rows[10], rows[11]])

    same = [(1, prose(5, 50), "a")] * 40 + [(None, prose(i, 50), "b") for i in range(40)]
    docs = spark.createDataFrame(same, "doc_id long, text string, source string")
    taken = Counter(r["source"] for r in corpus_pipeline.source_mix(spark, docs, "").collect())
    assert abs(taken["a"] - 80 / 3) <= 1 and abs(taken["b"] - 160 / 3) <= 1


def test_chats_are_restored_from_the_output(spark):
    said = ["</s>[INST] ok [/INST]", "<|turn|>x<|end|>", "<~|next|>", "", None, "[~~INST] <s>"]
    rows = [(1, i, ["user", "assistant"][i // 2 % 2], t) for i, t in enumerate(said)] + [(2, None, None, "x"), (2, 1, "assistant", "y")]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = {r["conv_id"]: r for r in chat.format_chats(turns).select("conv_id", chat.read_turns(F.col("formatted")).alias("turns"), chat.read_trained_text(F.col("formatted"), F.col("loss_spans")).alias("trained")).collect()}
    assert [tuple(t) for t in got[1]["turns"]] == [(r, t or "") for _, _, r, t in rows[:6]]
    assert got[1]["trained"] == "<~|next|>" and got[2]["trained"] == "y"


def test_url_rules_cover_subdomains_and_the_longest_wins(spark):
    urls = ["http://a.EXAMPLE.net/en/x?q", "http://b.net/fr/", "http://net", "x", None, "http://example.com/de/1#a", "http://notexample.com/de/1", "https://w.org/fr/"]
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    listed = spark.createDataFrame(list(url_rules.SECTION_RULES), "host string, path string, verdict string")
    got = {r["page_id"]: (r["rule"], r["verdict"]) for r in url_rules.filter_urls(pages, listed, blocks=1).collect()}
    none = (None, "allow")
    assert got == dict(enumerate([("example.net/en/", "allow"), ("net/", "block"), none, none, none, ("example.com/de/", "block"), none, ("org/fr/", "allow")]))


def test_chats_with_thousands_of_turns_keep_every_place(spark):
    # Made-up turns with characters of one to four bytes; several follow one another in one role.
    rng = random.Random(6)
    rows = [(1, i, rng.choice(["user", "assistant"]), "".join(rng.choices("aé€🙂<|>~", k=rng.randrange(9)))) for i in range(3000)]
    turns = spark.createDataFrame(rows, "conv_id long, turn int, role string, text string")
    got = chat.format_chats(turns).withColumn("trained", chat.read_trained_text(F.col("formatted"), F.col("loss_spans"))).first()
    said = [t for _, _, role, t in rows if role == "assistant"]
    assert got["trained"] == "".join(said) and len(got["loss_spans"]) == len(said)
    marked = [got["formatted"][s["start"] : s["start"] + s["length"]] for s in got["loss_spans"]]
    assert [re.sub(r"<~(?=~*\|)", "<", m) for m in marked] == said


def test_long_url_lists_equal_brute_force(spark):
    rng = random.Random(7)
    host = lambda: ".".join(rng.choices(["a", "b", "www", "net", "org"], k=rng.randrange(1, 5)))
    path = lambda: "/" + "".join(rng.choices("xy/", k=rng.randrange(6)))
    listed = {(host(), path() if rng.random() < 0.9 else ""): rng.choice(["allow", "block"]) for _ in range(900)}
    urls = [(i, f"http://{host()}{path()}{rng.choice(['', '?q=/x', '#y'])}") for i in range(1500)] + [(9999, None)]
    rules = spark.createDataFrame([(*k, v) for k, v in listed.items()], "host string, path string, verdict string")
    got = {r["page_id"]: r for r in url_rules.filter_urls(spark.createDataFrame(urls, "page_id long, url string"), rules).collect()}
    assert len(got) == len(urls) and got[9999]["rule"] is None
    for i, url in urls[:-1]:
        at, below = re.fullmatch(r"http://([^/?#]*)([^?#]*).*", url).groups()
        fits = [(len(h + p), len(h), h + p, v) for (h, p), v in listed.items() if ("." + at).endswith("." + h) and below.startswith(p)]
        assert (got[i]["rule"], got[i]["verdict"]) == (max(fits)[2:] if fits else (None, "allow"))


def test_the_filter_of_a_long_list_drops_most_other_urls(spark):
    keys = spark.range(50_000).select(F.concat(F.lit("host"), "id", F.lit("/")).alias("key"))
    blocks = url_rules.blocks_for(50_000)
    words = url_rules.bloom_filter(keys, blocks).scalar()
    assert keys.where(~url_rules.may_hold(words, F.col("key"), blocks)).count() == 0
    others = spark.range(50_000).select(F.concat(F.lit("other"), "id", F.lit("/")).alias("key"))
    assert others.where(url_rules.may_hold(words, F.col("key"), blocks)).count() < 1000
    assert url_rules.blocks_for(10**9) == url_rules.MAX_BLOCKS and url_rules.blocks_for(0) == 1


def test_fingerprints_within_the_radius_are_all_found(spark, documents):
    prints = {r["doc_id"]: r["fingerprint"] for r in simhash.fingerprints(documents.select("doc_id", "text")).collect()}
    assert prints[5] == prints[6] and prints[0] == prints[1] == 0
    rng = random.Random(1)
    base = [rng.getrandbits(63) for _ in range(40)]
    near = [b ^ sum(1 << k for k in rng.sample(range(63), d % 6)) for d, b in enumerate(base)]
    table = spark.createDataFrame([(x,) for x in base + near], "fingerprint long")
    got = {(r["query"], r["fingerprint"]) for r in simhash.within_radius(table, table).collect()}
    assert got == {(a, b) for a in base + near for b in base + near if (a ^ b).bit_count() <= 3}


def test_surrogates_are_distinct_consistent_and_leave_other_text_alone(spark):
    texts = ["write to ann@mail.example.com or 10.0.0.7", "ann@mail.example.com again", "Mrs. Anna Smith", "plain words 2024", None, ""]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "key").collect()}
    assert "ann@" not in got[0]["text"] + got[1]["text"] and "10.0.0.7" not in got[0]["text"]
    assert got[0]["text"].split()[2] == got[1]["text"].split()[0]
    assert got[2]["text"].startswith("Mrs. ") and got[2]["text"] != texts[2]
    assert [got[i]["text"] for i in (3, 4, 5)] == texts[3:]
    many = spark.createDataFrame([(f"Mr {c}o",) for c in "ABCDEFGHIJKLMNOPQRSTUVWXYZ"], "entity string")
    pairs = surrogates.assign_surrogates(many, "key").collect()
    assert len({r["surrogate"] for r in pairs}) == 26


def test_surrogates_keep_people_and_numbers_together(spark):
    # People and numbers are made up for the test.
    texts = [
        "Mrs. Anna Smith came. Mrs. Smith sat, Mrs Smith spoke; then Anna Smith left, and Smith's car too. Smithers stayed.",
        "Mr Smith, Smith, called 663-555-6869, or (663) 555-6869, or +1 663 555 6869.",
        "Dr. Eva Klein met Señora Doe's son.",
        "Smith without a title elsewhere",
    ]
    rows = [(i, t, "g", "f", 5) for i, t in enumerate(texts)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, _given string, _found string, _others int")
    got = {r["doc_id"]: r for r in surrogates.replace_entities(docs, "key").collect()}
    assert got[0]["_given"] == "g" and got[0]["_found"] == "f" and got[0]["_others"] == 5
    said = re.fullmatch(
        r"Mrs\. (\w+) (\w+) came\. Mrs\. (\w+) sat, Mrs (\w+) spoke; then (\w+) (\w+) left, and (\w+)'s car too\. Smithers stayed\.", got[0]["text"]
    ).groups()
    assert said[0] == said[4] != "Anna" and len({said[i] for i in (1, 2, 3, 5, 6)}) == 1 and said[1] != "Smith"
    called = re.fullmatch(r"Mr (\w+), \w+, called (\d{3}-\d{3}-\d{4}), or (\(\d{3}\) \d{3}-\d{4}), or \+1 (\d{3} \d{3} \d{4})\.", got[1]["text"]).groups()
    assert called[0] == said[1] and len({re.sub(r"\D", "", n) for n in called[1:]}) == 1 and "555" not in called[1][:3]
    assert not {"Eva", "Klein", "Doe"} & set(re.findall(r"\w+", got[2]["text"])) and got[3]["text"] == texts[3]


def test_many_names_stay_distinct_and_natural(spark):
    names = spark.range(30_000).select(F.concat(F.lit("Mrs N"), F.translate(F.col("id").cast("string"), "0123456789", "abcdefghij")).alias("entity"))
    given = [r["surrogate"] for r in surrogates.assign_surrogates(names, "key").collect()]
    assert len(set(given)) == 30_000
    assert all(re.fullmatch(r"Mrs [A-Z][a-z]{3,20}", g) for g in given)


def test_secrets_are_found_in_any_case_and_without_quotes(spark):
    # All credentials here are made up for the test.
    secrets = {
        'PASSWORD="hunter2222"': "hunter2222",
        'AWS_SECRET_ACCESS_KEY="wJalrMadeUp/K7MDENG"': "wJalrMadeUp/K7MDENG",
        'Api_Key: "sk_live_4eC39Hq"': "sk_live_4eC39Hq",
        "password: hunter2222": "hunter2222",
        "Password=correcthorse;User=ann": "correcthorse",
        "see /u?token=abc123def&user=ann": "abc123def",
        '{"passwd": "p@ssw0rd.x1"}': "p@ssw0rd.x1",
    }
    plain = ["the key: patience wins", "Turkey: 1990-2000", "max(x, key=itemgetter(1))", "password: ********"]
    docs = spark.createDataFrame(list(enumerate([*secrets, *plain])), "doc_id long, text string")
    got = [r["text"] for r in surrogates.replace_entities(docs, "key").orderBy("doc_id").collect()]
    for (text, secret), new in zip(secrets.items(), got):
        before, after = text.split(secret)
        value = new[len(before) : len(new) - len(after)]
        assert new == before + value + after
        assert value != secret and "w0rd" not in value and "ssw" not in value
    assert got[len(secrets) :] == plain


def test_languages_of_held_out_texts(spark):
    kinds = {"en": "the and of with there this", "de": "der und für nicht schön über", "fr": "les et où être français déjà"}
    rng = random.Random(4)
    rows = [(i, k, " ".join(rng.choices(w.split(), k=12))) for i in range(60) for k, w in kinds.items()]
    table = spark.createDataFrame(rows, "i int, lang string, text string")
    model = language.fit(table.where("i < 40"))
    assert language.identify(table.where("i >= 40"), model).where("lang != lang_pred").count() == 0
    blank = spark.createDataFrame([(None,), ("",), ("12 !",)], "text string")
    assert {r["lang_pred"] for r in language.identify(blank, model).collect()} == {"und"}


def test_empty_tables(documents):
    none = documents.where("doc_id < 0")
    file = bpe.read_tokenizer("word_bpe_49k.json")
    for frame in (
        bpe.encode(none, file), ngram_join.similar_documents(none), suffix_dedup.remove_repeats(none), quality.ledger(none),
        mixing.mix(none), surrogates.replace_entities(none, "key"), simhash.fingerprints(none), language.identify(none, language.fit(none.withColumn("lang", F.lit("x")))),
    ):
        assert frame.count() == 0


def test_long_runs_of_any_pattern_are_replaced_whole(spark):
    units = ["x@a" + ".a" * 400_000, "a." * 300_000 + "@b.de", "1 " * 300_000, "1.1." * 200_000, "key=" * 200_000, "Mr A" * 200_000, "+1 (2) 3" * 90_000]
    texts = [(i, f"see {unit} now") for i, unit in enumerate(units)] + [(99, "mail x@a.b.c. Then go...")]
    replaced = {r["doc_id"]: r["text"] for r in surrogates.replace_entities(spark.createDataFrame(texts, "doc_id long, text string"), "k").collect()}
    assert len(replaced) == len(texts)
    assert replaced[0] != texts[0][1] and len(replaced[0]) == len(texts[0][1])
    assert replaced[99].endswith(".c. Then go...") and "x@a.b.c" not in replaced[99]
