"""Operators on small tables with odd rows, against brute-force answers and exact round trips.

All texts, URLs and pages here are made up for the tests.
"""

from __future__ import annotations

import hashlib
import gzip
import io
import os
import zlib
import zipfile

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from rxledger.llm import archives, fingerprints, hidden_markov, language, mixing, near_duplicates, packing, substrings, url_filter, vectors
from rxledger.llm.components import connected_components
from rxledger.llm.tables import running_total
from rxledger.llm.words import find_words

SCHEMA = "doc_id bigint, text string, lang string, source string, n_chars bigint, part int"


def words(start: int, count: int) -> str:
    return " ".join(f"w{i}" for i in range(start, start + count))


@pytest.fixture(scope="module")
def docs(spark):
    """Exact and near copies, a shared passage, a null, an empty, a one-word, a wordless and a long text, and a repeated row."""
    rows = [
        (1, words(0, 120), "en", "a"),
        (2, words(0, 120), "en", "a"),
        (3, words(0, 118) + " end here", "en", None),
        (4, "before it " + words(20, 60) + " after it", None, "b"),
        (5, None, "en", "b"),
        (6, "", None, None),
        (7, "word", "en", "c"),
        (8, " \n\t ", "en", "c"),
        (9, "Zeichen Wörter für das ß " + words(5000, 9000), "de", "a"),
        (10, words(700, 70), "en", "a"),
        (10, words(700, 70), "en", "a"),
    ]
    return spark.createDataFrame([(*row, None, 1) for row in rows], SCHEMA)


@pytest.fixture(scope="module")
def none(docs):
    return docs.where("false").coalesce(1)


def test_words_split_at_ascii_white_space_only():
    texts = pa.array(["a b c", "", "  D\x0be "])
    found = find_words(texts, lower=True)
    data = found.data.tobytes()
    assert [data[s:e].decode() for s, e in zip(found.start, found.end)] == ["a b", "c", "d", "e"]
    assert list(found.first) == [0, 2, 2, 4]


def test_running_total_spans_partitions(spark):
    rows = spark.range(500).select((500 - F.col("id")).alias("id"), F.lit(2).alias("n"))
    found = running_total(rows, [F.col("id")], "n", "before").collect()
    assert all(row.before == 2 * (row.id - 1) for row in found) and len(found) == 500


def test_components_of_chains_and_stars(spark):
    links = [(i, i + 1) for i in range(30)] + [(100, 100 + i) for i in range(1, 40)] + [(7, 7), (None, 3)]
    found = dict(connected_components(spark.createDataFrame(links, "a bigint, b bigint")).collect())
    assert found == {**{i: 0 for i in range(31)}, **{i: 100 for i in range(100, 140)}}


def test_fingerprints(docs, none):
    found = {row.doc_id: row for row in fingerprints.fingerprint_documents(docs).collect()}
    assert found[1].fingerprint == found[2].fingerprint != found[3].fingerprint
    assert found[2].near_next == 1.0 and found[5].fingerprint == "" and found[6].near_next == 1.0
    two, three = words(0, 120), words(0, 118) + " end here"
    half = len(three) // 2
    assert found[3].edited_sha256 == hashlib.sha256((three[: len(three) - half] + two[:half]).encode()).hexdigest()
    assert found[4].near_edited > found[4].near_next
    assert fingerprints.fingerprint_documents(none).count() == 0


def test_repeated_passages(docs, none):
    found = {row.doc_id: row for row in substrings.remove_repeats(docs, carry=("lang",)).collect()}
    assert (found[1].n_removed, found[2].n_removed, found[3].n_removed, found[4].n_removed) == (0, 120, 118, 60)
    assert found[3].kept_text == "end here" and found[4].kept_text == "before it after it"
    assert found[4].kept_sha256 == hashlib.sha256(b"before it after it").hexdigest()
    assert found[5].n_words == found[6].n_words == found[8].n_words == 0 and found[10].n_removed == 0
    assert found[9].n_words == 9005 and found[9].lang == "de"
    assert substrings.remove_repeats(none).count() == 0


def test_near_duplicates(docs, none):
    found = {row.doc_id: row for row in near_duplicates.near_duplicates(docs).collect()}
    assert [found[i].component_id for i in range(1, 11)] == [1, 1, 1, 4, 5, 6, 7, 8, 9, 10]
    assert found[1].n_shingles == 116 and found[7].n_shingles == 1 and found[5].n_shingles == 0
    assert near_duplicates.near_duplicates(none).count() == 0


def test_large_group_of_near_copies_is_whole(spark):
    """600 texts, each with its own few changes: more than one block."""
    random = np.random.default_rng(1)
    rows = []
    for i in range(600):
        text = [f"w{k}" for k in range(200)]
        for k in random.integers(0, 200, 4):
            text[k] = f"x{i}_{k}"
        rows.append((i, " ".join(text)))
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle=2)
    assert {row.component_id for row in found.collect()} == {0}


def test_vectors(spark):
    random = np.random.default_rng(2)
    base = random.standard_normal((400, 16))
    near = base[:50] + 0.05 * random.standard_normal((50, 16))
    rows = [(i, v.tolist(), i % 2) for i, v in enumerate(base)] + [(400 + i, v.tolist(), i % 2) for i, v in enumerate(near)]
    rows += [(450, base[0].tolist(), 0), (451, base[1].tolist(), None), (452, None, 0), (453, [0.0] * 16, 0), (454, [float("nan")] * 16, 0), (455, [1.0], 0)]
    found = {r.vec_id: r for r in vectors.near_duplicate_vectors(spark.createDataFrame(rows, "vec_id bigint, embedding array<float>, label int")).collect()}
    assert len(found) == 456 and found[0].n_links == 2 and found[450].component_id == 0 and not found[450].kept
    assert sum(found[400 + i].component_id == i for i in range(50)) >= 48
    assert all(found[i].n_links == 0 and found[i].kept for i in (451, 452, 453, 454, 455))


def unit(rows: np.ndarray) -> np.ndarray:
    return rows / np.linalg.norm(rows, axis=1, keepdims=True)


def vector_table(spark, rows: np.ndarray):
    ids = pa.array(np.arange(len(rows)))
    lists = pa.FixedSizeListArray.from_arrays(pa.array(rows.ravel()), rows.shape[1]).cast(pa.list_(pa.float64()))
    return spark.createDataFrame(pa.table({"vec_id": ids, "embedding": lists, "label": pa.array(np.zeros(len(rows), np.int64))}))


def test_links_of_a_large_group_of_near_copies_are_all_counted(spark):
    random = np.random.default_rng(6)
    rows = random.standard_normal((30_000, 32))
    rows[:10_000] = rows[0] + 0.25 * random.standard_normal((10_000, 32))
    rows = unit(rows)
    links = np.concatenate([(rows[at : at + 1000] @ rows[:10_000].T >= 0.93).sum(axis=1) - 1 for at in range(0, 10_000, 1000)])
    found = vectors.near_duplicate_vectors(vector_table(spark, rows)).where("vec_id < 10000").toPandas().set_index("vec_id")
    assert 0.2 < links.mean() / 10_000 < 1 and found["n_links"].sum() >= 0.999 * links.sum()


def test_pairs_are_found_after_leaves_are_split_again(spark, monkeypatch):
    monkeypatch.setattr(vectors, "SAMPLE", 1_024)
    monkeypatch.setattr(vectors, "LARGE", 100)
    monkeypatch.setattr(vectors, "LEAF", 30)
    random = np.random.default_rng(7)
    rows = unit(random.standard_normal((12_000, 32)))
    apart = random.standard_normal((2_000, 32))
    apart = unit(apart - (apart * rows[:2_000]).sum(axis=1, keepdims=True) * rows[:2_000])
    rows[2_000:4_000] = 0.94 * rows[:2_000] + np.sqrt(1 - 0.94**2) * apart
    found = vectors.near_duplicate_vectors(vector_table(spark, rows)).where("vec_id < 2000 and n_links > 0").count()
    assert found >= 1_980


def test_archives_are_zip_files_and_come_back(spark, tmp_path):
    rows = [(1, "http://a.example/x", "<p>é</p>"), (2, None, "<p>é</p>"), (3, "http://b.example", None), (4, "u", ""), (None, "v", "z")]
    pages = spark.createDataFrame(rows, "page_id bigint, url string, html string")
    folder = tmp_path.as_uri()
    files = archives.write_archives(pages, folder)
    found = {row.page_id: row for row in archives.read_archives(files, folder).collect()}
    assert (found[1].record_type, found[1].refers_to, found[1].payload_bytes) == ("revisit", 2, 9)
    assert found[1].payload_digest == found[2].payload_digest == archives.payload_digest("<p>é</p>".encode())
    assert found[3].refers_to == 4 and found[4].payload_bytes == 0 and found[None].record_type == "response"
    with zipfile.ZipFile(found[2].file) as package:
        assert package.testzip() is None and archives.DATA in package.namelist()
    ids = set()
    for row in found.values():
        with open(row.file, "rb") as file:
            file.seek(row.offset)
            fields, payload = archives.parse_record(file.read(row.length))
        assert {"warc-type", "warc-record-id", "warc-date", "content-length", "content-type"} <= fields.keys()
        assert ("warc-profile" in fields) == (row.record_type == "revisit") and (payload == b"") == (row.payload_bytes == 0 or "warc-profile" in fields)
        ids.add(fields["warc-record-id"])
    assert len(ids) == len(rows)
    nothing = archives.write_archives(pages.where("false"), folder)
    assert archives.read_archives(nothing, folder).count() == 0


def test_packages_of_other_writers_are_read(spark, tmp_path):
    """Two archives, one of them uncompressed, and a compressed index with a line about itself (made up for the test)."""
    one = gzip.compress(b"WARC/1.0\r\nWARC-Type: resource\r\nContent-Length: 3\r\n\r\nabc\r\n\r\n")
    two = b"WARC/1.0\r\nwarc-type:response\r\nContent-Type: application/http\r\nContent-Length: 21\r\n\r\nHTTP/1.1 200 OK\r\n\r\nde\r\n\r\n"
    place = '{{"url": "http://a.example/{{x", "filename": "{}", "offset": "{}", "length": {}}}'
    lines = ["!meta 0 {}", "example,a)/ 2020 " + place.format("one.warc.gz", 4, len(one)), "example,b)/ 2020 " + place.format("two.warc", 0, len(two))]
    with zipfile.ZipFile(tmp_path / "other.wacz", "w") as package:
        package.writestr("archive/one.warc.gz", b"skip" + one)
        package.writestr("archive/two.warc", two)
        package.writestr("indexes/index.cdx.gz", gzip.compress("\n".join(lines).encode()))
        package.writestr("datapackage.json", "{}")
    files = spark.createDataFrame([(str(tmp_path / "other.wacz"),)], "file string")
    found = archives.read_archives(files, tmp_path.as_uri()).orderBy("offset").collect()
    assert [(row.record_type, row.payload_digest) for row in found] == [
        ("resource", archives.payload_digest(b"abc")), ("response", archives.payload_digest(b"de"))
    ]


def test_reader_finds_stored_members_of_any_zip():
    class Sized(io.BytesIO):
        def size(self):
            return len(self.getvalue())

    file = Sized()
    with zipfile.ZipFile(file, "w") as out:
        out.writestr("stored", b"plain")
        out.writestr("packed", b"x" * 99, zipfile.ZIP_DEFLATED)
        out.comment = b"a comment"
    (at, size) = archives.stored_members(file)["stored"]
    assert file.getvalue()[at : at + size] == b"plain" and "packed" not in archives.stored_members(file)
    with pytest.raises(ValueError):
        archives.stored_members(Sized(b"no archive"))


def test_hidden_markov_scores(docs, none):
    found = {row.doc_id: row for row in hidden_markov.score_documents(docs, F.col("doc_id") != 4).collect()}
    assert found[4].held_out and not found[1].held_out
    assert found[5].n_tokens == found[6].n_tokens == 1 and found[5].score == found[6].score
    assert found[4].n_known == 61 and np.isclose(found[1].score, found[2].score)
    assert hidden_markov.score_documents(none, F.lit(True)).count() == 0


def test_forward_recursion_sums_over_all_paths():
    random = np.random.default_rng(4)
    k, size = hidden_markov.STATES, 5
    model = hidden_markov.Model(np.arange(size - 1, dtype=np.uint64), *(random.dirichlet(np.ones(n), s).squeeze() for n, s in ((k, 1), (k, k), (size, k))))
    symbols = np.array([0, 3, 4, 1])
    total = 0.0
    for path in np.ndindex(*(k,) * 4):
        p = model.start[path[0]] * model.emits[path[0], symbols[0]]
        for t in range(1, 4):
            p *= model.moves[path[t - 1], path[t]] * model.emits[path[t], symbols[t]]
        total += p
    assert np.isclose(model.forward(symbols, np.array([0, 4]))[0], np.log(total))


def test_packing_round_trip(docs, none):
    from tokenizers import Tokenizer

    path = os.path.join(os.environ["TOKENIZER_DIR"], "word_bpe_49k.json")
    # Made up for the test: a text with stray end and start markers, as scraped pages have them.
    marked = "One.<|endoftext|> <|startoftext|>Two <|endoftext|>, three<|EndOfText|> <|ENDOFTEXT|>x four<|startoftext|>"
    docs = docs.union(docs.where("doc_id = 9").withColumn("doc_id", F.lit(11)).withColumn("text", F.lit(marked)))
    rows = packing.pack_documents(docs, path, length=64).collect()
    sequences = {}
    for row in sorted(rows, key=lambda row: (row.sequence_id, row.offset)):
        assert row.offset == sequences.get(row.sequence_id, 0) and row.ids_crc32 == zlib.crc32(row.ids)
        sequences[row.sequence_id] = row.offset + row.length
    assert all(n == 64 for i, n in sequences.items() if i < max(sequences))
    for doc_id in (9, 11):
        own = sorted((row for row in rows if row.doc_id == doc_id), key=lambda row: row.start)
        ids = np.frombuffer(b"".join(row.ids for row in own), "<u4")
        text = docs.where(F.col("doc_id") == doc_id).first().text
        assert ids.tolist() == Tokenizer.from_file(path).encode(text, add_special_tokens=False).ids + [2]
    assert packing.pack_documents(none, path).count() == 0


def test_hilbert_neighbours_are_one_step_apart():
    points = np.stack(np.meshgrid(*[np.arange(8)] * 3), axis=-1).reshape(-1, 3)
    keys = packing.hilbert_keys(points, 3)
    assert sorted(keys) == list(range(512))
    assert (np.abs(np.diff(points[np.argsort(keys)], axis=0)).sum(1) == 1).all()


def test_url_verdicts(spark):
    urls = ["https://WWW.Example.com/en/x?y", "http://a.example.com/en/", "http://b.net/fr/1#t", "http://c.org/z", None, "no url", "http://d.com"]
    found = url_filter.judge_urls(spark.createDataFrame(list(enumerate(urls)), "page_id bigint, url string")).collect()
    found = {row.page_id: row for row in found}
    assert [found[i].rule for i in range(7)] == ["www.example.com/en/", "example.com/en/", "net/fr/", None, None, None, None]
    assert (found[0].host, found[0].path, found[0].verdict) == ("www.example.com", "/en/x", "allow")
    assert found[4].host == found[5].path == "" and {row.verdict for row in found.values()} <= {"allow", "block"}


def test_source_mix(docs, none):
    rows = mixing.mix_documents(docs).collect()
    assert len(rows) == 11 and all(row.taken <= 2 * row["size"] for row in rows)
    for target in {row.target for row in rows}:
        assert abs(sum(row.taken for row in rows if row.target == target) - target) <= 1 + mixing.MISS * target
    ordered = mixing.in_training_order(docs)
    assert ordered.columns == docs.columns and ordered.count() > 0 and mixing.in_training_order(none).count() == 0


def test_mix_takes_whole_documents_in_training_order(spark):
    """Sources of many equal documents need no cut; line breaks and columns with any name stay."""
    rows = [(i, f"one\ntwo  three {i}", "abc"[i % 3], 7, i) for i in range(900)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, source string, _time int, positions int")
    taken = mixing.in_training_order(docs).collect()
    assert {(row.doc_id, row.text, row._time, row.positions) for row in taken} <= {(i, text, 7, i) for i, text, *_ in rows}
    plan = {row.doc_id: row for row in mixing.mix_documents(docs).collect()}
    assert all(row.taken % 4 == 0 and row.taken == 4 * len(row.positions) for row in plan.values())
    assert len(taken) == sum(len(row.positions) for row in plan.values())
    times = sorted(time for row in plan.values() for time in row.positions)
    place = {}
    for row in taken:
        nth = place[row.doc_id] = place.get(row.doc_id, -1) + 1
        assert plan[row.doc_id].positions[nth] == times.pop(0)


def test_a_cut_document_keeps_its_line_breaks(spark):
    docs = spark.createDataFrame([(1, "a\nb  c d", "s")], "doc_id bigint, text string, source string")
    assert sorted(row.text for row in mixing.in_training_order(docs).collect()) == ["a\nb", "a\nb  c d"]


def test_languages_on_held_out_texts(spark):
    random = np.random.default_rng(5)
    common = {"en": "the of and this with that have from", "de": "der die und nicht mit das ist ein", "fr": "les des dans une pour est que avec"}
    rows = [(i, " ".join(random.choice(common[lang].split(), 8)), lang) for i, lang in enumerate(list(common) * 60)]
    rows += [(900, None, "en"), (901, "12 + 34", "de"), (902, "", None)]
    docs = spark.createDataFrame(rows, "doc_id bigint, text string, lang string")
    found = {row.doc_id: row for row in language.identify_languages(docs, F.col("doc_id") < 120).collect()}
    assert np.mean([found[i].lang_pred == rows[i][2] for i in range(120, 180)]) > 0.95
    assert all(found[i].lang_pred == "und" and found[i].score == 0 for i in (900, 901, 902))
    assert language.identify_languages(docs.where("false"), F.lit(True)).count() == 0


def changed_copies(random, count: int, length: int, changes: int, start: int = 0) -> list[tuple[int, str]]:
    """Texts of the same words, each with ``changes`` places of its own."""
    rows = []
    for i in range(start, start + count):
        text = [f"w{start}_{k}" for k in range(length)]
        for k in random.choice(length, changes, replace=False):
            text[k] = f"x{i}_{k}"
        rows.append((i, " ".join(text)))
    return rows


def smallest_linked(rows: list[tuple[int, str]]) -> dict[int, int]:
    """Component of each text by comparing all pairs of sets of neighbouring words."""
    sets = {}
    for i, text in rows:
        split = text.lower().split()
        sets[i] = set(zip(split, split[1:]))
    root = {i: i for i in sets}
    for i in sorted(sets):
        for j in sorted(sets):
            both = len(sets[i] & sets[j])
            if i < j and root[i] != root[j] and 100 * both >= 80 * len(sets[i] | sets[j]):
                old, new = max(root[i], root[j]), min(root[i], root[j])
                root = {k: new if r == old else r for k, r in root.items()}
    return root


@pytest.mark.parametrize("members", [near_duplicates.MEMBERS, 40])
def test_near_duplicates_equal_brute_force(spark, monkeypatch, members):
    """Groups well above, near and just below the bound, in whole and in cut groups."""
    monkeypatch.setattr(near_duplicates, "MEMBERS", members)
    monkeypatch.setattr(near_duplicates, "BLOCK", 32)
    random = np.random.default_rng(8)
    rows = changed_copies(random, 120, 200, 11) + changed_copies(random, 120, 200, 15, 200) + changed_copies(random, 60, 200, 3, 400)
    found = near_duplicates.near_duplicates(spark.createDataFrame(rows, "doc_id bigint, text string"), shingle=2)
    assert {row.doc_id: row.component_id for row in found.collect()} == smallest_linked(rows)


def test_look_alikes_are_not_listed_in_pairs(spark):
    """Texts that are alike by about 0.72: candidates grow with their number, not with its square."""
    random = np.random.default_rng(9)
    for count in (300, 600):
        rows = spark.createDataFrame(changed_copies(random, count, 400, 16), "doc_id bigint, text string")
        signed = rows.mapInArrow(near_duplicates._signatures(2), "id bigint, n_shingles bigint, digest bigint, signature binary, bands array<bigint>").checkpoint()
        members = signed.select("id", F.explode("bands").alias("bucket"))
        pairs = near_duplicates._candidates(members, signed.select("id", "signature"), 0.8).count()
        mixed = members.withColumnRenamed("bucket", "group").withColumn("component", F.col("id")).join(signed.select("id", "n_shingles", "signature"), "id")
        alike = near_duplicates._join_components(mixed, 0.8, exact=False).count()
        assert pairs <= 2 * count and 0 < alike <= 24 * count
        assert near_duplicates.near_duplicates(rows, shingle=2).where("kept").count() == count


def test_stages_of_the_corpus_send_few_texts_to_python_at_once(spark):
    docs = spark.range(3000).selectExpr("id AS doc_id", "repeat('many words ', 1000) AS text", "'en' AS lang", "'web' AS source", "11000L AS n_chars")
    corpus_pipeline.keep_one_of_near_duplicates(spark, docs.limit(2), "")

    def sizes(batches):
        for batch in batches:
            yield pa.RecordBatch.from_arrays([pa.array([batch.nbytes])], names=["size"])

    largest = docs.coalesce(1).mapInArrow(sizes, "size bigint").agg({"size": "max"}).first()[0]
    assert largest < 2 * corpus_pipeline.BATCH_BYTES
