"""Tests for the forum's thread table, vector indexes, Q&A assistant and topic maps."""

import re
import zlib
from collections import Counter, defaultdict

import numpy as np
import pytest

from tarnworks.functions.times import Period
from tarnworks.models import PASSAGE, QUERY
from tarnworks.models.offline import HashedWordEmbedder
from tarnworks.plans.forum import definitions, topics
from tarnworks.plans.forum.assistant import (
    answer_questions,
    answer_from_index,
    qa_answer_with_context,
    qa_ask_stored_index,
)
from tarnworks.plans.forum.index import (
    ANSWER_INDEX,
    PASSAGE_INDEX,
    qa_embedding_index,
    update_answer_index,
)
from tarnworks.plans.forum.live_search import qa_live_index_search
from tarnworks.plans.forum.threads import (
    ANSWER_SCHEMA,
    QUESTION_SCHEMA,
    join_threads,
    load_forum_csvs,
    qa_big_table,
)
from tarnworks.sources.store import NotPublished, Store
from tests.fakes import read_recorded_calls, with_call_recording, write_folder
from tests.support import (
    assert_same_rows,
    collect_rows,
    run_sql,
    table,
    utc,
    write_tables,
)


def embedding(text, dimensions=64):
    counts = np.zeros(dimensions)
    for word in re.findall("[A-Za-z0-9]+", text):
        counts[zlib.crc32(word.lower().encode()) % dimensions] += 1
    return counts / (np.linalg.norm(counts) or 1)


def embed_source_questions(source):
    texts = "SELECT id, title || ' ' || body AS text FROM qa_questions WHERE text IS NOT NULL ORDER BY id"
    ids, texts = zip(*collect_rows(run_sql(texts, source)))
    return list(ids), np.array([embedding(text[:600]) for text in texts])


def test_join_threads_merges_duplicate_answers_and_repeats_tags(spark):
    questions_df = table(
        spark,
        [(1, "t", "b"), (2, None, "b"), (3, "untagged", "b")],
        "id int, title string, body string",
    )
    answers_df = table(
        spark,
        [(1, "x"), (1, "x"), (2, None), (3, "x"), (9, "x")],
        "parentid int, body string",
    )
    tags_df = table(
        spark, [(1, "b"), (1, "a"), (2, None), (2, "z"), (2, "z")], "id int, tag string"
    )
    expected = [
        (1, "t b", "x", ["a", "a", "b", "b"]),
        (2, None, None, ["z", "z", None]),
    ]
    assert_same_rows(join_threads(questions_df, answers_df, tags_df), expected)


def test_thread_table_is_sorted_and_records_row_counts(spark, source, output):
    ids = [
        row.question_id
        for row in qa_big_table(spark, source, output, start="2016-12-01").collect()
    ]
    count_sql = (
        "SELECT count(*) FROM qa_questions WHERE creationdate > '2016-12-01T00:00:00Z'"
    )
    ((recent_count,),) = collect_rows(run_sql(count_sql, source))
    assert ids and ids == sorted(ids)
    assert Store(spark, output).resolve().metrics == {
        "questions_read": recent_count,
        "rows_written": len(ids),
    }


def test_forum_loads_from_csv(spark, tmp_path):
    files = {
        "questions/a.csv": b'Id,Title,Body,CreationDate\n1,,"<p>\n""hi""</p>",2016-10-01T12:00:00Z\n',
        "answers/a.csv": b"Id,ParentId,Body,CreationDate\n2,1,42,\n",
        "tags/a.csv": b"Id,Tag\n1,c++\n1,c++\n",
    }
    expected = [
        ("questions", 1, None, "", '<p>\n"hi"</p>', None, utc("2016-10-01T12:00")),
        ("answers", 2, 1, None, "42", None, None),
        *[("tags", 1, None, None, None, "c++", None)] * 2,
    ]
    assert_same_rows(load_forum_csvs(spark, write_folder(tmp_path, files)), expected)


def test_indexing_covers_all_passages_and_is_idempotent(spark, any_source, output):
    expected = []
    for question_id, question, answer, _ in collect_rows(
        run_sql(definitions.THREADS, any_source)
    ):
        text = f"{question} {answer}"[:600]
        expected.append((question_id, answer, text, embedding(text).tolist()))
    for _ in range(2):
        index_df = qa_embedding_index(spark, any_source, output)
        assert_same_rows(index_df.drop("two_d_vectors"), expected)
        ids = [row.id for row in Store(spark, output).read(PASSAGE_INDEX).collect()]
        assert len(ids) == len(set(ids)) == len(expected)
    coordinates = np.array([row.two_d_vectors for row in index_df.collect()])
    assert coordinates.shape == (len(expected), 2) and coordinates.mean(
        axis=0
    ) == pytest.approx([0, 0], abs=1e-9)


def test_incremental_load_upserts_only_affected_records(spark, tmp_path, output):
    large_id = 10**6
    november = utc("2016-11-05")
    december = utc("2016-12-05")
    questions = [(1, "t", "b", None), (large_id, "t", "b", None), (3, None, "b", None)]
    answers = [
        (7, 1, "a", november),
        (8, 1, "b", november),
        (9, large_id, "c", november),
    ]
    answers += [
        (2, 1, "d", december),
        (4, 1, None, december),
        (5, 3, "e", december),
        (6, 404, "f", december),
    ]
    source = write_tables(
        tmp_path,
        qa_questions=table(spark, questions, QUESTION_SCHEMA),
        qa_answers=table(spark, answers, ANSWER_SCHEMA),
    )
    index_df = update_answer_index(
        spark, source, output, Period("2016-11-01", "2016-12-01")
    )
    assert_same_rows(index_df.select("id", "answer_id"), [("1", 8), (str(large_id), 9)])
    for _ in range(2):
        index_df = update_answer_index(
            spark, source, output, Period("2016-12-01", "2017-01-01")
        )
        records = [("1", 2, "t b d"), (str(large_id), 9, "t b c")]
        assert_same_rows(
            index_df, [(*record, embedding(record[2]).tolist()) for record in records]
        )
        assert Store(spark, output).resolve().metrics == {"records_upserted": 1}


def test_assistant_answers_from_stored_index(spark, any_source, tmp_path, output):
    qa_embedding_index(spark, any_source, output)
    model = with_call_recording(HashedWordEmbedder, tmp_path / "embedded")
    chat_model = with_call_recording(
        lambda: lambda prompt: "\n Try turning it off. \t", tmp_path / "asked"
    )
    answers_df = qa_answer_with_context(spark, any_source, output, model, chat_model)

    contexts = defaultdict(list)
    for query_id, *_, text in sorted(
        collect_rows(run_sql(definitions.nearest_passages_sql(10), any_source))
    ):
        contexts[query_id].append(text)
    assert_same_rows(
        answers_df,
        [
            (key, "\n".join(texts), "Try turning it off.")
            for key, texts in contexts.items()
        ],
    )
    assert {role for _, role in read_recorded_calls(tmp_path / "embedded")} == {QUERY}
    assert len(read_recorded_calls(tmp_path / "asked")) == len(contexts)


def test_any_string_id_can_be_upserted(spark, output, tiny_partitions):
    records_df = table(
        spark,
        [(key,) for key in ("doc-a", "", "9" * 30, *map(str, range(20)))],
        "id string",
    )
    for _ in range(2):
        with Store(spark, output).run() as run:
            ANSWER_INDEX.upsert(run, records_df)
    assert_same_rows(Store(spark, output).read(ANSWER_INDEX.name), records_df)


def test_only_edited_answer_is_reembedded_and_replaced(spark, tmp_path, output):
    def write_forum(*bodies):
        answers_df = table(
            spark,
            [(n, 1, body, utc("2016-11-01")) for n, body in enumerate(bodies)],
            ANSWER_SCHEMA,
        )
        questions_df = table(
            spark,
            [(1, "t", "b", utc("2016-11-01")), (2, "open", "b", None)],
            QUESTION_SCHEMA,
        )
        tags_df = table(spark, [(1, "a")], "id bigint, tag string")
        return write_tables(
            tmp_path / bodies[-1],
            qa_questions=questions_df,
            qa_answers=answers_df,
            qa_tags=tags_df,
        )

    qa_embedding_index(spark, write_forum("kept", "draft"), output)
    model = with_call_recording(HashedWordEmbedder, tmp_path / "embedded")
    assert (
        qa_embedding_index(spark, write_forum("kept", "edited"), output, model).count()
        == 2
    )
    assert read_recorded_calls(tmp_path / "embedded") == [[["t b edited"], PASSAGE]]
    assert_same_rows(
        Store(spark, output).read(PASSAGE_INDEX).select("chunk_text"),
        [("t b kept",), ("t b edited",)],
    )
    assert (
        qa_answer_with_context(spark, write_forum("final"), output).first().context
        == "t b final"
    )
    with pytest.raises(NotPublished, match="prepared for search"):
        answer_from_index(
            Store(spark, output), table(spark, [("Why?",)], "question string")
        )


def test_user_questions_are_answered_from_stored_index_at_target_recall(
    spark, any_source, tmp_path, output
):
    results = qa_ask_stored_index(spark, any_source, output).orderBy("rank").collect()
    passage_vectors = np.array(
        [row.vector for row in Store(spark, output).read(PASSAGE_INDEX).collect()]
    )
    user_messages_sql = "SELECT DISTINCT text FROM conversations WHERE role = 'user' AND regexp_matches(text, '[A-Za-z0-9]')"
    tenth_best = {
        text: np.sort(passage_vectors @ embedding(text))[-10]
        for (text,) in collect_rows(run_sql(user_messages_sql, any_source))
    }
    assert Counter(row.query for row in results) == dict.fromkeys(tenth_best, 10)
    assert all(
        abs(row.score - embedding(row.query) @ embedding(row.chunk_text)) < 1e-11
        and row.reply
        for row in results
    )
    assert (
        0.8
        <= np.mean([row.score >= tenth_best[row.query] - 1e-6 for row in results])
        < 1
    )

    model = with_call_recording(HashedWordEmbedder, tmp_path / "embedded")
    questions = [("How to sort a list?",)] * 2 + [(None,)]
    exact_df = answer_from_index(
        Store(spark, output), table(spark, questions, "question string"), model, k=3
    ).orderBy("rank")
    assert [row.score for row in exact_df.collect()] == pytest.approx(
        np.sort(passage_vectors @ embedding(questions[0][0]))[:-4:-1]
    )
    assert read_recorded_calls(tmp_path / "embedded") == [[[questions[0][0]], QUERY]]


def test_live_index_returns_latest_records_at_target_recall_for_each_run(
    spark, any_source
):
    updates = """
        SELECT CASE WHEN a.creationdate < '2016-11-01T00:00:00Z' THEN 1
                    WHEN a.creationdate < '2016-12-01T00:00:00Z' THEN 2 ELSE 3 END,
               q.id, a.id, left(title || ' ' || q.body || ' ' || a.body, 600) AS text
        FROM qa_questions q JOIN qa_answers a ON parentid = q.id WHERE text IS NOT NULL ORDER BY a.id
    """
    unanswered_filter = "id NOT IN (SELECT parentid FROM qa_answers) AND regexp_matches(title, '[A-Za-z0-9]')"
    titles = dict(
        collect_rows(
            run_sql(
                f"SELECT id, title FROM qa_questions WHERE {unanswered_filter}",
                any_source,
            )
        )
    )
    updates, results = collect_rows(run_sql(updates, any_source)), sorted(
        collect_rows(qa_live_index_search(spark, any_source))
    )
    for run_id, dimensions in ((1, 64), (2, 64), (3, 64), (4, 61)):
        latest = {
            question_id: (answer_id, text)
            for load_id, question_id, answer_id, text in updates
            if load_id <= run_id
        }
        vectors = {
            (question_id, answer_id): embedding(text, dimensions)
            for question_id, (answer_id, text) in latest.items()
        }
        hits = []
        for query_id, title in titles.items():
            exact_scores = dict(
                zip(
                    vectors,
                    np.array(list(vectors.values())) @ embedding(title, dimensions),
                )
            )
            scores = {
                row[3:5]: row[5] for row in results if row[:2] == (run_id, query_id)
            }
            assert len(scores) == 10 and list(scores.values()) == sorted(
                scores.values(), reverse=True
            )
            assert scores == pytest.approx(
                {key: exact_scores[key] for key in scores}, abs=1e-11
            )
            hits += [
                score >= sorted(exact_scores.values())[-10] - 1e-6
                for score in scores.values()
            ]
        assert np.mean(hits) >= 0.9
    assert len(results) == 4 * 10 * len(titles)


def test_question_without_passages_is_still_answered(spark):
    questions_df = table(spark, [(1, "Why?")], "query_id int, question string")
    passages_df = table(spark, [], "query_id int, rank int, chunk_text string")
    answers_df = answer_questions(
        questions_df, passages_df, lambda: lambda prompt: prompt.content
    )
    assert collect_rows(answers_df) == [
        (1, "", '{"question":"Why?","context":""}', None, False)
    ]


def test_approx_related_questions_meets_minimum_recall(spark, large_source):
    ids, vectors = embed_source_questions(large_source)
    scores = vectors @ vectors.T
    index_by_id = {question_id: i for i, question_id in enumerate(ids)}
    np.fill_diagonal(scores, -np.inf)
    tenth_best = np.sort(scores)[:, -10]
    related = collect_rows(topics.approx_related_questions(spark, large_source))
    pairs = [
        (index_by_id[question_id], index_by_id[neighbor_id], score)
        for question_id, _, neighbor_id, score in related
    ]
    assert all(abs(score - scores[i, j]) < 1e-11 for i, j, score in pairs)
    assert sum(
        score >= tenth_best[i] - 1e-6 for i, _, score in pairs
    ) > 0.85 * 10 * len(ids)


def test_projection_is_centered_uncorrelated_and_maximizes_variance(spark, any_source):
    ids, vectors = embed_source_questions(any_source)
    projection = np.array(
        sorted(collect_rows(topics.vector_projection_2d(spark, any_source)))
    )
    assert projection[:, 0].tolist() == ids and projection[:, 1:].mean(
        axis=0
    ) == pytest.approx([0, 0], abs=1e-9)
    assert np.cov(projection[:, 1:].T) == pytest.approx(
        np.diag(np.linalg.eigvalsh(np.cov(vectors.T))[:-3:-1]), abs=1e-9
    )


def test_topic_grid_counts_untruncated_questions_per_cell(spark, source):
    first_tags_sql = "SELECT id, min(tag) AS own FROM qa_tags GROUP BY id HAVING own IN ('javascript', 'python', 'c++')"
    tags = defaultdict(lambda: "unknown", collect_rows(run_sql(first_tags_sql, source)))
    projection = collect_rows(
        topics.vector_projection_2d(spark, source, characters=None)
    )
    cell_counts = Counter(
        (x // 0.25 / 4 + 0.125, y // 0.25 / 4 + 0.125, tags[q])
        for q, x, y in projection
    )
    assert_same_rows(
        topics.question_topic_grid(spark, source, step=0.25),
        [(*key, n) for key, n in cell_counts.items()],
    )


def test_neighbor_map_assigns_finite_coordinates_to_every_question(spark, rough_source):
    projection = np.array(
        sorted(collect_rows(topics.vector_neighbor_map_2d(spark, rough_source)))
    )
    assert (
        projection[:, 0].tolist() == embed_source_questions(rough_source)[0]
        and np.isfinite(projection).all()
    )
