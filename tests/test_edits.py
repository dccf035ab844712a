"""Tests for tokenization, edit scripts and review job outputs, using synthetic text."""

import datetime
import json
import random
from pathlib import Path

from hypothesis import given, settings
from hypothesis import strategies as st

from macroloom.operators.edits import compute_edit_script, tokenize, with_edit_script
from macroloom.plans.review.inbox import MALFORMED_PUSHES, review_inbox_load
from macroloom.plans.review.outbox import OUTBOX, review_decisions_export
from macroloom.sources.outputs import OutputFolder
from tests.brute_force.edits import diff_tokens
from tests.support import add_rows, make_df, collect_tuples

TOKEN_LISTS = st.lists(st.sampled_from("abc"), max_size=12)


def test_tokenize_assigns_token_kinds(spark):
    text_df = make_df(
        spark,
        "id int, text string",
        [(1, "it's \N{NBSP}\\cite{a-b}\\🙂\N{NEL}"), (2, ""), (3, None)],
    )
    assert [
        row[1:]
        for row in collect_tuples(
            tokenize(text_df, ["id"], "text"), "token_no", "token", "kind"
        )
    ] == [
        ("it's", "word"),
        (" \N{NBSP}", "space"),
        ("\\cite", "command"),
        ("{", "other"),
        ("a-b", "word"),
        ("}", "other"),
        ("\\", "other"),
        ("🙂", "other"),
        ("\N{NEL}", "other"),
    ]


def test_edit_script_prefers_removal_on_tie():
    expected = [
        ("remove", "a"),
        ("remove", " "),
        ("equal", "b"),
        ("add", " "),
        ("add", "a"),
    ]
    assert list(compute_edit_script("a b", "b a")) == expected


@settings(max_examples=500, deadline=None, derandomize=True, database=None)
@given(TOKEN_LISTS, TOKEN_LISTS)
def test_edit_script_matches_brute_force(old, new):
    assert list(compute_edit_script(old, new)) == diff_tokens(old, new)


def test_edit_script_matches_brute_force_across_blocks():
    choices = random.Random(0).choices
    for old_length, new_length in ((700, 500), (50, 900), (900, 75)):
        old = choices("abcdef", k=old_length)
        new = choices("abcdef", k=new_length)
        assert list(compute_edit_script(old, new)) == diff_tokens(old, new)


def test_edit_script_reconstructs_both_versions_of_long_text(spark):
    choices = random.Random(1).choices
    old, new = (" ".join(map(str, choices(range(3000), k=20_000))) for _ in range(2))
    [row] = with_edit_script(
        make_df(spark, "old string, new string", [(old, new)]), "old", "new"
    ).collect()
    assert "".join(step.token for step in row.steps if step.op != "add") == old
    assert "".join(step.token for step in row.steps if step.op != "remove") == new


def make_push(push_id, *suggestion_ids):
    suggestions = [{"id": suggestion_id} for suggestion_id in suggestion_ids]
    return {
        "push_id": push_id,
        "payload": json.dumps({"run_id": "r", "suggestions": suggestions}),
    }


def test_inbox_keeps_latest_push_per_run_and_reports_only_malformed_pushes(
    spark, tmp_path
):
    data_dir = add_rows(tmp_path, "review_inbox", [make_push(1, "a", "b")])
    output_dir = str(tmp_path / "out")
    review_inbox_load(spark, data_dir, output_dir)
    empty_push = {"push_id": 3, "payload": "{}"}
    truncated_push = {"push_id": 4, "payload": '{"run'}
    add_rows(tmp_path, "review_inbox", [make_push(2, "c"), empty_push, truncated_push])
    assert collect_tuples(
        review_inbox_load(spark, data_dir, output_dir), "suggestion_id"
    ) == [("c",)]
    assert collect_tuples(
        OutputFolder(spark, output_dir).read(MALFORMED_PUSHES), "push_id"
    ) == [(4,)]


def test_outbox_has_one_record_per_run_as_of_latest_submission(spark, tmp_path):
    def make_action(action_id, kind, text=None):
        acted_at = datetime.datetime(2025, 3, 4, 12, 0, action_id)
        target = {"run_id": "r", "suggestion_id": "a"}
        return {
            "action_id": action_id,
            **target,
            "action_kind": kind,
            "replacement_text": text,
            "acted_at": acted_at,
        }

    data_dir = add_rows(tmp_path, "review_inbox", [make_push(1, "b", "a")])
    first_batch = [make_action(1, "accept", "x"), make_action(2, "send")]
    second_batch = [
        make_action(3, "save", "y"),
        make_action(4, "publish"),
        make_action(5, "reject"),
    ]
    for actions in (first_batch, second_batch):
        add_rows(tmp_path, "review_actions", actions)
        review_decisions_export(spark, data_dir, str(tmp_path / "out"))
    [outbox_dir] = OutputFolder(spark, tmp_path / "out").paths(OUTBOX)
    [line] = [
        line
        for part_file in Path(outbox_dir).glob("*.json")
        for line in part_file.read_text().splitlines()
    ]
    assert json.loads(line) == {
        "run_id": "r",
        "decided_at": "2025-03-04T12:00:04.000Z",
        "publish": True,
        "decisions": [
            {"id": "b", "status": "pending", "replacement_text": ""},
            {"id": "a", "status": "accepted", "replacement_text": "y"},
        ],
    }
