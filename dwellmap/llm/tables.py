"""Table schemas for the text corpus."""

from dwellmap.sources.tables import Table

DOCUMENTS = Table(
    "documents",
    "doc_id bigint, text string, lang string, source string, n_chars bigint",
)
LABELS = Table("labels", "doc_id bigint, quality int, toxic int")
BENCHMARK = Table("benchmark", "item_id bigint, text string")
CONVERSATIONS = Table(
    "conversations", "conv_id bigint, turn bigint, role string, text string"
)
