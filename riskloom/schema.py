"""Names and schemas of the health survey's files, tables and topics."""

import re
from collections.abc import Iterable, Sequence

# Feature names in model input order, spelled as in CSV headers and JSON messages.
FEATURES = (
    "HighBP",
    "HighChol",
    "CholCheck",
    "BMI",
    "Smoker",
    "Stroke",
    "HeartDiseaseorAttack",
    "PhysActivity",
    "Fruits",
    "Veggies",
    "HvyAlcoholConsump",
    "AnyHealthcare",
    "NoDocbcCost",
    "GenHlth",
    "MentHlth",
    "PhysHlth",
    "DiffWalk",
    "Sex",
    "Age",
    "Education",
    "Income",
)

# The label's name in raw exports, and in the offline training files.
EXPORT_LABEL = "Diabetes_binary"
LABEL = "DiabetesBinary"

# Default topic names.
INPUT_TOPIC = "health_data_topic"
PAST_RESULT_TOPIC = "health_data_topic_results_1"
RESULT_TOPIC = "health_data_topic_results_2"
CORRECTION_TOPIC = "health_data_topic_corrections"

# The production model's name, and the consumer name used to track the scoring stream's offsets.
DEPLOYED_MODEL = "deployed"
SCORING_CONSUMER = "scorer"

MESSAGE_SCHEMA = (
    "topic STRING, partition_no BIGINT, offset_no BIGINT, sent_at TIMESTAMP, "
    "msg_key BINARY, payload BINARY"
)

# Internal column names that could collide with input field names.
_RESERVED_COLUMNS = frozenset(
    "content digest fault fold label numbers payload probability readable scorable score side "
    "status topic valid".split()
)


def column_of(name: str) -> str:
    """Normalize a file or message field name to a lowercase column name.

    Characters that need quoting in SQL become underscores; reserved names get a ``_field`` suffix.
    """
    column = re.sub(r"\W", "_", name.lower())
    return f"{column}_field" if column in _RESERVED_COLUMNS else column


def to_column_names(names: Iterable[str]) -> tuple[str, ...]:
    """Normalize file or message field names to column names."""
    return tuple(map(column_of, names))


def get_feature_names(label: str, header: Sequence[str]) -> tuple[str, ...]:
    """Validate a labelled file's header and return all field names except the label."""
    if label not in header:
        raise ValueError(f"The header has no column {label}.")
    features = tuple(name for name in header if name != label)
    columns = to_column_names([*features, "prediction"])
    if len(set(columns)) < len(columns) or column_of(label) in columns[:-1]:
        raise ValueError(
            "Names must differ in more than case, and no feature may be 'prediction'."
        )
    return features


FEATURE_COLUMNS = to_column_names(FEATURES)
EXPORT_LABEL_COLUMN = EXPORT_LABEL.lower()
LABEL_COLUMN = LABEL.lower()
