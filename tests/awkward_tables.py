"""A small version of every table, covering edge cases and boundary values.

All names, chats and corrupt files here are synthetic test data.
"""

import json
from datetime import datetime, timedelta, timezone
from pathlib import Path

from pyarrow import parquet

from tests.helpers import arrow_table, render_messages
from turnsmith import schemas
from turnsmith.functions.chat import ASSISTANT_HEADER, BOS, EOT, USER_HEADER

NOON = datetime(2010, 1, 1, 12, tzinfo=timezone.utc)
LATER = NOON + timedelta(days=3)


def timestamp_at(seconds: float) -> str:
    """Return an ISO 8601 log timestamp the given number of seconds after NOON."""
    return (
        (NOON + timedelta(seconds=seconds))
        .isoformat(timespec="milliseconds")
        .replace("+00:00", "Z")
    )


def make_support_log(topic: str, n_lines: int) -> bytes:
    lines = (
        f"{timestamp_at(9 * i)}\tuser{i % 2}\t\tsudo apt-get fixed {topic} part {i}\n"
        for i in range(n_lines)
    )
    return "".join(lines).encode()


# Synthetic logs with mixed line endings, invalid UTF-8 and unusual paths. A, B and C are also stored dialogues.
LOG_FILES = [
    ("a/1.tsv", make_support_log("the mouse", 12), NOON),
    (
        "a/_2.tsv",
        f"{timestamp_at(0)}\tann\t\ta\tb\r\n\r\n {timestamp_at(1)}\tbob \r\tann\tbob\thi\n\u3000\nlone".encode(),
        NOON,
    ),
    (
        "old logs/c++ 100%.TXT",
        b'\xef\xbb\xbft\tann\t\t"bad \xff\xed\xa0\x80\xf0\x9f\nx\x0by\xe2\x80\xa8z\n',
        NOON,
    ),
    (
        "réseau/.hidden",
        "t\tann\t\tproper \ufffd\nt\tann\t\tproper \ufffd\n".encode(),
        LATER,
    ),
    ("A", make_support_log("the disk", 7), NOON),
    ("B", b" \n\t\n", NOON),
    ("C", None, NOON),
    ("zero", b"", NOON),
]

# Synthetic messages: gaps of 600 and 601 seconds in A, lengths of 7500 and 7501 in D, duplicates in C.
UTTERANCES = [
    ("A", 0, timestamp_at(0), "ann", "", "wifi drops after suspend"),
    ("A", 1, timestamp_at(0), "", "", "-!- bob has joined"),
    ("A", 2, timestamp_at(60), "bob", "ann", " Hello "),
    ("A", 3, timestamp_at(60.9), "", None, "which module is loaded"),
    ("A", 4, timestamp_at(660), "ann", "bob", "iwlwifi"),
    ("A", 5, timestamp_at(1261.8), "bob", "", "reload the module"),
    ("A", 6, timestamp_at(1261.1), "ann", "bob", "thanks!"),
    ("A", 7, timestamp_at(1320), "ann", "", "  "),
    ("A", 8, "n/a", "bob", "", "clock is broken"),
    ("B", 0, timestamp_at(3600), "", "", "reload the module"),
    ("B", 1, timestamp_at(3630), None, "", "thanks!"),
    ("C", 0, timestamp_at(0), "  ", " ", "ok\t"),
    *[("C", 1, timestamp_at(5), "", "", " -!- not a notice")] * 4,
    ("C", 2, timestamp_at(6), "\t", "", "\u00a0"),
    ("C", 3, timestamp_at(4), "unknown", "", None),
    ("C", 4, timestamp_at(2), "Cy", "", "O\u212a"),
    ("C", 5, timestamp_at(7), "Cy", "", "\u0130"),
    ("D", 0, timestamp_at(0), "dee", "", "\U0001f427" * 7000),
    ("D", 1, timestamp_at(1), "Dee", "", "x" * 500),
    ("D", 2, timestamp_at(2), "dee", "", "y" * 7001),
    ("\U0001f427" * 90, 0, timestamp_at(0), "ann", "", "ab"),
    ("\U0001f427" * 90, 1, timestamp_at(1), "bob", "", "c"),
    ("\uff5e", 0, timestamp_at(0), "ann", "", "ab"),
    ("\uff5e", 1, timestamp_at(9), "ann", "", "c"),
    *[
        ("times", line_no, time, "tim", "", f"message {line_no}")
        for line_no, time in enumerate(
            [
                None,
                "",
                "2010-02-30T10:00:00.000Z",
                "2012-02-29T10:00:00.000Z",
                "2010-01-01T24:00:00.000Z",
                "2010-01-01T23:59:60.000Z",
                "2010-01-01T10:00:00Z",
                timestamp_at(0) + "\n",
                " " + timestamp_at(0),
                "\ufeff" + timestamp_at(0),
                "2010-01-01T10:00:00.000+00:00",
                "1969-12-31T23:59:59.999Z",
                "1970-01-01T00:00:00.001Z",
                "1582-10-10T00:00:00.000Z",
                "9999-12-31T23:59:59.999Z",
                "0000-01-01T00:00:00.000Z",
                "2010-09-26T02:30:00.000Z",
                "２０１０-01-01T10:00:00.000Z",
            ]
        )
    ],
]

# Synthetic pairs near the turn limits, with tags and markers in messages. The test split is empty.
PAIR_SPLITS = [
    *[
        ("slow", i, "train", f"q{i}", f"a{i}", gap, 100 + i)
        for i, gap in enumerate([50, 10, 60, 20, 40, 30])
    ],
    *[
        ("long", i, "train", "sudo ls", "that worked " * (i + 1) * 30, 7, 9 - i // 4)
        for i in range(16)
    ],
    *[("fifteen", i, "train", "grep it", f"thanks {i}", 600, i) for i in range(15)],
    *[
        (
            "twice",
            3,
            "train",
            " a__eou__b__eot__c\u2003",
            "__eot__d__EOU__ __eou__",
            0,
            5,
        )
    ]
    * 2,
    ("slow", 9, "val", "q0", "a0", 1, 1),
    (
        "marked",
        1,
        "val",
        f"x{USER_HEADER}y",
        f'{ASSISTANT_HEADER}git{EOT}, "kernel" works',
        5,
        1,
    ),
    ("marked", 2, "val", "", "\r\n", 5, 1),
    ("other", 1, "holdout", "a", "bc", 2, 2),
    ("other", 2, "holdout", "ab", "c", 2, 2),
]

# Synthetic chats: null, truncated, missing markers, too long, or with a low-quality final reply.
CHAT_EXAMPLES = [
    (-5, "test", None),
    (
        1,
        "test",
        render_messages(
            "my disk is full",
            "run df -h, sudo apt-get clean",
            "ok",
            " that worked,\u3000thanks a lot ",
        ),
    ),
    (2, "test", "no markers in this filesystem User text"),
    (3, "test", render_messages("which one", "did you try a reboot?")),
    (
        4,
        "test",
        render_messages(
            "link", "see HTTP docs for more help", "and a user block at the end"
        ),
    ),
    (5, "test", render_messages("short", "too short")),
    (
        6,
        "test",
        render_messages("quote", f'say "hi", {ASSISTANT_HEADER} reload the drivers')[
            : -len(EOT)
        ],
    ),
    (7, "test", ""),
    (8, "test", f"hello big world{EOT}bye"),
    (10, "train", render_messages(*["x", "x"] * 2)),
    (11, "train", render_messages(*["x", "x x"] * 3)),
    (12, "train", render_messages(*["look", "also"] * 9)),
    (
        13,
        "train",
        render_messages(
            "got  it lol haha hmm idk nope yep",
            "",
            "my_ls LS-",
            "thank",
            "you",
            "apt-get works here",
        ),
    ),
    (
        14,
        "train",
        render_messages(
            "sudo grep", "a b c", "kernel", "w " * 3900, "fixed", "a" * 301
        ),
    ),
    (15, "train", "lol haha hmm"),
    (16, "train", render_messages("x", "one", "x", "")),
    (20, "val", ' null\r\n"NA", \\" \x00\r é\U0001f427\n'),
    (2**62, "holdout", BOS),
]

# Synthetic exports, some deliberately truncated or missing a text column.
EXPORT_FILES = [
    (
        "train/b.csv",
        "train",
        'full_text\n"a\n\n""b"", \\"\n\n""\nplain text \n"x",surplus\n""""\n"a\r\nb\rc"',
    ),
    (
        "train/a.csv",
        "train",
        'text,"full_text"\r\nno,"yes\r\nyes"\r\n\r\nmissing\r\n,\r\n',
    ),
    (
        "train/long.csv",
        "train",
        f'text\n"{render_messages("hello " * 900, "abab " * 900)}"\nnull\nNA\n',
    ),
    ("train/cut.csv", "train", 'full_text\n"whole"\n"cut ""off'),
    ("val/0.csv", "val", '\nfull_text\n""\n'),
    ("val/1.csv", "val", "full_text"),
    ("val/2.csv", "val", "text\n" + "\U0001f427" * 100),
    ("val/case.csv", "val", "Full_Text\nx\n"),
    ("test/null.csv", "test", None),
    ("test/zero.csv", "test", ""),
    ("holdout/x.csv", "holdout", "text\nx\n"),
]

# Synthetic answers: retried, duplicated, empty, or for chats excluded from evaluation.
MODEL_ANSWERS = [
    *[(1, 1, "base", "That worked, THANKS", NOON)] * 2,
    (3, 2, "base", "an early attempt with sudo", NOON),
    (2, 2, "base", None, LATER),
    (4, 6, "base", "wrong", NOON),
    (5, 6, "base", "try reloading a driver", NOON),
    (6, 5, "base", "to an unusable chat", NOON),
    (7, 1, "tuned", "Right Click\nпривет café " * 30, NOON),
    (8, 3, "tuned", "", NOON),
    (9, 4, "tuned", "see more docs", NOON),
    (10, 999, "lost", "to no chat", NOON),
    (11, 20, "lost", "to a val chat", NOON),
    (12, 8, "alone", "hello world", NOON),
]


def _trainer_state_json(*events: object) -> str:
    return json.dumps({"global_step": 1, "log_history": list(events)}, indent=2)


# Synthetic trainer states with tied losses and irregular events. The states for run 4 are deliberately malformed.
TRAINER_STATES = [
    (1, 100, _trainer_state_json({"step": 100, "eval_loss": 0.1}), LATER),
    (
        1,
        900,
        _trainer_state_json(
            {"step": 100, "loss": 2, "Loss": 9},
            {"step": 100, "eval_loss": 1.5},
            {"step": 200, "eval_loss": 1.2},
            {"step": 300, "loss": 0.5, "eval_loss": 1.2},
            {"step": 800, "loss": None},
            {"step": 800, "eval_loss": 1.4},
            {"step": 800, "eval_loss": 1.3},
            {"step": 900, "runtime": 3},
        ),
        NOON,
    ),
    (1, 1000, _trainer_state_json({"step": 1000, "eval_loss": 0.2})[:-3], NOON),
    (2, 100, _trainer_state_json({"step": 10, "loss": 3.0}), NOON),
    (2, 200, _trainer_state_json(), NOON),
    (
        3,
        100,
        _trainer_state_json(
            {"step": "7", "loss": "1.5"},
            4,
            None,
            {"loss": True, "eval_loss": 2.5e-3},
            {"loss": [1]},
        ),
        NOON,
    ),
    (4, 100, None, NOON),
    (4, 200, '{"log_history": "none"}', NOON),
    (4, 300, '{"global_step": 300}', NOON),
    (4, 400, _trainer_state_json({"step": 1, "loss": 1.0}) + " trailing", NOON),
    (4, 500, f"[{_trainer_state_json({'step': 1, 'loss': 1.0})}]", NOON),
    (5, 100, _trainer_state_json({"step": 10, "loss": 3.0}), NOON),
]

PROBE_QUESTIONS = [
    (1, "", None),
    (2, " it is full ", "clean up"),
    (3, "FULL", "?"),
    (4, f"go{EOT}again", ""),
]

REPLY_MODELS = [
    ("base", "", "hello", 1.0),
    ("base", "hello", EOT, 2.0),
    ("base", "hello", "there", 1.9),
    ("base", "full", "sudo", 1.0),
    ("base", "full", "Zip", 1.0),
    ("base", "assistant", "leaked", 1.0),
    ("loop", "again", "and", 0.5),
    ("loop", "and", "again", 0.5),
    ("loop", "ok", "and", -1.0),
]

TOKEN_VOCAB = list(
    enumerate(
        ["ab", "aa", " a", "abab", "é", "lo", "llo", "xyz", "\n\n", " w", "aaaa"],
        start=260,
    )
)

TOKEN_TRANSITIONS = [(97, 98, 5), (260, 260, 2), (300, 97, 1)]

TABLES = {
    "log_files": LOG_FILES,
    "utterances": UTTERANCES,
    "pair_splits": PAIR_SPLITS,
    "chat_examples": CHAT_EXAMPLES,
    "export_files": EXPORT_FILES,
    "model_answers": MODEL_ANSWERS,
    "trainer_states": TRAINER_STATES,
    "probe_questions": PROBE_QUESTIONS,
    "reply_models": REPLY_MODELS,
    "token_vocab": TOKEN_VOCAB,
    "token_transitions": TOKEN_TRANSITIONS,
}


def write(output_dir: Path, tables: dict[str, list[tuple]]) -> str:
    for name, rows in tables.items():
        parquet.write_table(
            arrow_table(rows, schemas.TABLES[name]), output_dir / f"{name}.parquet"
        )
    return str(output_dir)
