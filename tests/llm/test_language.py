import random
from zlib import crc32

import pytest

from orderloom.llm.jobs import language_report
from orderloom.llm.language import identify_languages, train_language_model
from tests.llm.corpora import (
    collect_multiset,
    collect_by_doc_id,
    make_documents_df,
    make_documents_table,
    read_rows,
    write_tables,
)

# Syllables for three synthetic languages.
SYLLABLES = {
    "aa": "ka to mi ra ne su",
    "bb": "sch ung ber ei ch ra",
    "cc": "жи ло ва ни ко ст",
}


def make_language_text(lang, n_words, seed=0):
    rng = random.Random(f"{lang}{seed}")
    return " ".join(
        "".join(rng.choices(SYLLABLES[lang].split(), k=rng.randint(1, 4)))
        for _ in range(n_words)
    )


@pytest.fixture(scope="module")
def model(spark):
    langs = [*SYLLABLES] * 5
    texts = [make_language_text(lang, 200, seed) for seed, lang in enumerate(langs, 1)]
    return train_language_model(
        make_documents_df(
            spark, [*texts, None, "", "zzz"], langs=[*langs, "aa", "dd", None]
        )
    )


def test_estimates_language_proportions_in_mixed_text(spark, model):
    texts = [
        f"{make_language_text('aa', 300)} {make_language_text('bb', 700)}",
        " ".join(
            make_language_text(lang, n)
            for lang, n in zip(SYLLABLES, (20_000, 60_000, 120_000))
        ),
        f"{make_language_text('aa', 300)} {make_language_text('bb', 2)} {make_language_text('aa', 300)}",
        make_language_text("cc", 30).upper(),
    ]
    rows = collect_by_doc_id(identify_languages(make_documents_df(spark, texts), model))
    expected = [
        {"bb": 0.7, "aa": 0.3},
        {"cc": 0.6, "bb": 0.3, "aa": 0.1},
        {"aa": 1},
        {"cc": 1},
    ]
    for doc_id, proportions in enumerate(expected):
        assert list(dict(rows[doc_id].languages)) == list(proportions)
        assert dict(rows[doc_id].languages) == pytest.approx(proportions, abs=0.02)
        assert (rows[doc_id].lang_pred, rows[doc_id].score) == rows[doc_id].languages[0]


def test_higher_penalty_selects_fewer_languages(spark, model):
    docs = make_documents_df(
        spark, [f"{make_language_text('aa', 300)} {make_language_text('bb', 30)}"]
    )
    assert [
        len(identify_languages(docs, model, penalty).first().languages)
        for penalty in (12, 500)
    ] == [2, 1]


def test_texts_without_letters_are_undetermined(spark, model):
    docs = make_documents_df(
        spark,
        [None, "", " \n", "12 + 3", "😀 —", "kato", "kato"],
        ids=[1, 2, 3, 4, None, 7, 7],
    )
    assert collect_multiset(identify_languages(docs, model), "lang_pred", "score") == {
        ("und", 0.0): 5,
        ("aa", 1.0): 2,
    }


def test_handles_empty_input_and_empty_training_set(spark, model):
    empty_df = make_documents_df(spark, [])
    assert identify_languages(empty_df, model).isEmpty()
    assert (
        identify_languages(
            make_documents_df(spark, ["kato"]), train_language_model(empty_df)
        )
        .first()
        .lang_pred
        == "und"
    )


def test_held_out_documents_are_excluded_from_training(spark, tmp_path):
    langs = [
        "cc" if crc32(str(doc_id).encode()) % 5 == 0 else "aa" for doc_id in range(30)
    ]
    table = make_documents_table(
        [make_language_text(lang, 40) for lang in langs], langs=langs
    )
    prediction_counts = collect_multiset(
        language_report(spark, write_tables(tmp_path, documents=table)),
        "held_out",
        "lang_pred",
    )
    assert prediction_counts == {
        (True, "aa"): langs.count("cc"),
        (False, "aa"): langs.count("aa"),
    }


def test_held_out_accuracy(spark, shop):
    rows = collect_by_doc_id(language_report(spark, shop))
    is_correct = [
        rows[doc["doc_id"]].lang_pred == doc["lang"]
        for doc in read_rows(shop)
        if rows[doc["doc_id"]].held_out
    ]
    assert sum(is_correct) / len(is_correct) > 0.98
