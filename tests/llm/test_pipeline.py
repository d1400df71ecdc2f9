"""The corpus pipeline and what its stages rely on, over made-up texts. All credentials are made up."""

import hashlib
import random

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from clickguard.llm import decontamination, language, secrets, shards
from clickguard.llm.finding_examples import CREDENTIALS, LOOK_ALIKES, made_up_findings
from clickguard.llm.token_counts import Counter, CountTree
from clickguard.session import checkpoint_root

DOCS = "doc_id bigint, text string, lang string, source string, n_chars bigint"
SYLLABLES = {"en": ["the", "and", "wor", "ing", "tion", "ly"], "de": ["der", "und", "sch", "keit", "ung", "ein"]}
TÄMÄ = "Tämä on suomenkielinen lause jossa kerrotaan säästä ja siitä miten eilen satoi koko päivän kaupungissa"


def sentence(lang, seed, n=60):
    r = random.Random(f"{lang} {seed}")
    return " ".join("".join(r.choice(SYLLABLES[lang]) for _ in range(r.randint(1, 3))) for _ in range(n))


def documents():
    token = hashlib.sha1(b"made up").hexdigest()
    item = " ".join(f"Item{i} question" for i in range(10))
    rows = [(i, sentence(lang, i), None if i % 7 == 0 else lang) for i, lang in enumerate(["en", "de"] * 40)]
    rows += [(100, rows[3][1] + " ende", None), (101, rows[3][1], "de"), (102, TÄMÄ, None), (103, None, "en"), (104, "", None), (105, "?! 123", "en")]
    rows += [(106, f"{rows[4][1]} {item} {rows[6][1]}", "en"), (107, f'{sentence("en", 107)} token = "{token}" the', None), (108, sentence("en", 108, 40_000), "en")]
    rows += [(None, sentence("de", "x"), "de"), (5, rows[5][1], "de")]
    docs = [(*row, "web", len(row[1] or "")) for row in rows]
    return docs, [(1, item), (2, "the"), (3, None)], token


def test_run_keeps_clean_documents_and_no_others(spark, tmp_path):
    docs, items, token = documents()
    spark.createDataFrame(docs, DOCS).write.parquet(f"{tmp_path}/documents.parquet")
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    found = {r.doc_id: r for r in corpus_pipeline.run(spark, str(tmp_path)).collect()}
    dropped = {100, 101, 102, 103, 104, 105, 106}
    assert set(found) == {row[0] for row in docs} - dropped
    assert all(r.decodes_to_text and r.n_tokens for r in found.values())


def test_stages_keep_all_columns(spark, tmp_path):
    docs, items, token = documents()
    df = spark.createDataFrame(docs, DOCS)
    spark.createDataFrame(items, "item_id bigint, text string").write.parquet(f"{tmp_path}/benchmark.parquet")
    for _, stage in corpus_pipeline.STAGES[:-1]:
        assert stage(spark, df, str(tmp_path)).schema.simpleString() == df.schema.simpleString()
        assert stage(spark, df.limit(0), str(tmp_path)).count() == 0


def test_unknown_languages_are_unfamiliar(spark):
    docs, _, _ = documents()
    df = spark.createDataFrame(docs, DOCS).withColumn("familiar", F.lit("old"))
    found = {r.doc_id: r for r in language.identify(df, language.fit(df.where("doc_id % 3 <> 1"))).collect()}
    assert found[102].familiar < 0.6
    assert all(r.familiar > 0.9 and r.lang_pred == ("de" if i % 2 else "en") for i, r in found.items() if i is not None and i < 80)


def test_a_language_with_few_texts_keeps_its_words(spark):
    rows = [(sentence("en", i), "en") for i in range(200)] + [(sentence("de", i, 20), "de") for i in range(2)]
    model = language.fit(spark.createDataFrame(rows, "text string, lang string"), known=40)
    german = {w for text, lang in rows if lang == "de" for w in text.split()}
    assert len(german & set(model.words)) >= 15


def test_no_credential_is_left_in_the_shared_folder(spark):
    docs, _, token = documents()
    found = {r.doc_id: r.text for r in secrets.redact(spark.createDataFrame(docs, DOCS)).collect()}
    assert token not in found[107] and "<secret>" in found[107]
    folder = checkpoint_root(spark).removeprefix("file:")
    stored = spark.read.option("recursiveFileLookup", "true").option("pathGlobFilter", "*.parquet").format("binaryFile").load(f"{folder}/clickguard/redact")
    tables = {r.path.rsplit("/", 1)[0] for r in stored.select("path").collect()}
    assert tables
    for table in tables:
        assert spark.read.parquet(table).select(F.to_json(F.struct("*")).alias("row")).where(F.contains("row", F.lit(token))).isEmpty()


@pytest.fixture(scope="module")
def habits(spark):
    return secrets.learn_habits(spark.createDataFrame([(i, sentence(lang, i)) for i in range(50) for lang in SYLLABLES], "doc_id bigint, text string"))


@pytest.mark.parametrize("part", range(3))
def test_credentials_and_look_alikes_of_kinds_not_learnt(spark, habits, part):
    held_out = [k for kinds in (CREDENTIALS, LOOK_ALIKES) for k in list(kinds)[part::3]]
    learnt = [k for k in (*CREDENTIALS, *LOOK_ALIKES) if k not in held_out]
    words = sorted(habits.words)
    forest = secrets.train_forest(secrets.label_examples(spark, made_up_findings(words, 60, kinds=learnt), habits))
    judged = secrets.judge(secrets.label_examples(spark, made_up_findings(words, 60, seed=8, kinds=held_out), habits), forest)
    right = judged.select(((F.col("probability") >= 0.5) == (F.col("label") == 1)).cast("int").alias("right"))
    assert right.agg(F.avg("right")).first()[0] > 0.7


def test_rows_with_one_id_are_redacted_by_their_own_text(spark):
    # Made-up credentials.
    value = lambda i: hashlib.sha1(str(i).encode()).hexdigest()
    rows = [(1, f'token = "{value(1)}"', "s"), (1, f'more before token = "{value(2)}" end', "s"), (1, f'token = "{value(1)}"', "s"), (1, "none", "s")]
    found = secrets.redact(spark.createDataFrame(rows, "doc_id bigint, text string, source string"))
    assert sorted(r.text for r in found.collect()) == ['more before token = "<secret>" end', "none", 'token = "<secret>"', 'token = "<secret>"']


def test_one_common_word_is_no_reason_to_drop_a_text(spark):
    docs = spark.createDataFrame([(1, "over the hill"), (2, None)], "doc_id bigint, text string")
    items = spark.createDataFrame([(1, "the")], "item_id bigint, text string")
    count = lambda **more: decontamination.find_leaks(docs, items, **more).where(F.size("leaks") > 0).count()
    assert (count(), count(fewest=8)) == (1, 0)


def test_shards_keep_the_callers_columns(spark, tmp_path):
    names = ["cell", "bits", "row", "size", "hash0", "n", "depth", "bytes"]
    rows = spark.range(500).select("id", F.when(F.col("id") % 5 > 0, 10).alias("size"), *(F.concat(F.lit(c), "id").alias(c) for c in names if c != "size"))
    found = shards.assign_shards(rows.withColumn("shard", F.lit("old")), "id", "size", 300)
    assert sorted(map(tuple, found.select(*rows.columns).collect()), key=str) == sorted(map(tuple, rows.collect()), key=str)
    shards.write_shards(rows, f"{tmp_path}/shards", "id", "size", 300)
    files = spark.read.parquet(f"{tmp_path}/shards").groupBy("shard", F.input_file_name()).agg(F.sum("size").alias("size")).collect()
    assert len(files) == len({r["shard"] for r in files}) > 10 and all((r["size"] or 0) <= 300 for r in files)


def test_a_tree_grows_with_large_insertions():
    ranks = {bytes([b]): b for b in range(256)}
    count = Counter(ranks)
    text = "one two " * 50
    tree = CountTree.of(text, count)
    r = random.Random(1)
    text, _ = tree.edit(text, 40, 3, "many new words " * 7000, count)
    for _ in range(50):
        start, length = r.randrange(len(text)), r.choice([0, 1, 9, 5000])
        new = r.choice(["", "x", " yes, ", "a b c " * 300])
        expected = text[:start] + new + text[start + length :]
        text, encoded = tree.edit(text, start, length, new, count)
        assert text == expected and encoded < len(new) + 2000
        assert (tree.chars[1], tree.tokens[1]) == (len(text), CountTree.of(text, count).tokens[1])
