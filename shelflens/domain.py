"""Constants and exceptions shared by all pipeline stages."""

SEED = 42

MARKS = (1, 2, 3, 4, 5)
MAX_NEGATIVE_MARK = 2
LOW_RATING_THRESHOLD = 4.5

# Complaint aspects, in tie-breaking order.
ASPECTS = ("defect", "size", "delivery", "quality", "price")
ASPECT_FLAGS = tuple(f"aspect_{aspect}" for aspect in ASPECTS)
NO_COMPLAINT = "—"

SPLITS = ("train", "val", "test")

PRODUCTS_PER_CATEGORY = 4_000
MAX_PAGES = 40
REVIEWS_PER_MARK = 20_000

VOCABULARY_SIZE = 30_000
MAX_SEQUENCE_WORDS = 64
MAX_SEQUENCE_SUBWORDS = 96

# Experiment names for the product and review datasets and their models.
RATING_EXPERIMENT = "tabular"
MARK_EXPERIMENT = "text"

# Run names reserved for publishing datasets and logging test metrics. All other runs are training runs.
DATASET_RUN = "dataset"
FINAL_TEST_RUN = "final_test"


class NoTrainingDataError(ValueError):
    """Raised when attempting to fit on an empty training split."""
