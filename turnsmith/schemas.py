"""Declared schemas of the tables that the jobs read and write."""

TRAIN, VAL, TEST = SPLITS = ("train", "val", "test")

LOG_FILES = "file_path string, file_bytes binary, modified_at timestamp"

UTTERANCES = (
    "dialogue_id string, line_no bigint, timestamp_text string, "
    "speaker string, addressee string, message string"
)

PAIRS = (
    "dialogue_id string, line_no bigint, context string, response string, "
    "time_gap_seconds bigint, response_ts_epoch bigint"
)

FORMATTED_PAIRS = f"{PAIRS}, text string, combined_length int"

PAIR_SPLITS = (
    "dialogue_id string, line_no bigint, split string, context string, response string, "
    "time_gap_seconds bigint, response_ts_epoch bigint"
)

CHAT_EXAMPLES = "example_id bigint, split string, full_text string"

EXPORT_FILES = "file_path string, split string, csv_text string"

TRAINING_BLOCKS = (
    "split string, block_no bigint, token_ids array<bigint>, n_tokens int, n_chats int"
)

MODEL_ANSWERS = (
    "answer_id bigint, example_id bigint, model_name string, "
    "prediction string, answered_at timestamp"
)

TRAINER_STATES = (
    "run_id bigint, checkpoint_step bigint, state_json string, saved_at timestamp"
)

PROBE_QUESTIONS = "probe_id bigint, question string, expected string"

REPLY_MODELS = "model_name string, word string, next_word string, logit double"

TOKEN_VOCAB = "token_id bigint, piece string"

TOKEN_TRANSITIONS = "token bigint, next_token bigint, n bigint"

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
