"""Fixed constants of the two jobs: bin edges, sentinels, grids, widths and seeds."""

from __future__ import annotations

# Seed text of the hash split: u = first 8 hex digits of md5("1001:" + key) / 2**32.
SPLIT_SEED = 1001
TRAIN_FRACTION = 0.7
# Salt of the cross-validation fold hash; differs from the split seed so folds
# are independent of the train/test cut.
FOLD_SALT = "fold"

# Text job.
TEXT_NUM_FEATURES = 1000
TEXT_REG_GRID = [0.01, 0.1, 0.2, 0.5, 1.0]
TEXT_FOLDS = 3
TEXT_MAX_ITER = 10
TEXT_SINGLE_REG = 0.1

# Stay job: target and measurement bin edges (inner edges; -inf and +inf are added).
STAY_CLASS_EDGES = [12.0, 42.0, 70.0]
MEASUREMENT_EDGES = {
    "hemoglobin": [-999.0, 12.0],
    "creatinine": [-999.0, 1.11],
    "albumin": [-999.0, 3.5, 5.0],
    "barthel": [-999.0, 20.0, 61.0, 91.0, 99.0],
    "pfeiffer": [-999.0, 2.0, 4.0, 8.0],
    "barthel_diff": [-999.0, -20.0, 20.0],
    "pfeiffer_diff": [-999.0, -2.0, 2.0],
}
MEASUREMENTS = list(MEASUREMENT_EDGES)
MEASUREMENT_FILL = -1000
INDICATORS = ["dementia", "constipation", "deafness", "visual_impairment"]
INDICATOR_FILL = 100
# Albumin readings above this become ALBUMIN_RECODE_VALUE before binning.
ALBUMIN_RECODE_ABOVE = 3.5
ALBUMIN_RECODE_VALUE = 1.0

# One-hot blocks in the order they are assembled: indicators, then measurement bins.
ONE_HOT_ORDER = INDICATORS + [
    "barthel", "pfeiffer", "hemoglobin", "creatinine", "albumin", "barthel_diff", "pfeiffer_diff",
]
# Columns of a stay extract, in file order.
STAY_SCHEMA = (
    "stay_id long, patient_id long, admitted_at timestamp_ntz, extracted_at timestamp_ntz, stay_days int, "
    "hemoglobin double, creatinine double, albumin double, barthel int, pfeiffer int, barthel_diff int, pfeiffer_diff int, "
    "dementia int, constipation int, deafness int, visual_impairment int, "
    "diag_pri string, diag_sec string, proc_pri string, proc_sec string, ext_causes string"
)
UNIDENTIFIED_PATIENT = 9999999999  # stands for every patient without a known identity
CODE_LISTS = ["diag_pri", "diag_sec", "proc_pri", "proc_sec", "ext_causes"]

# Code embeddings (skip-gram).
EMBED_DIM = 100
EMBED_MIN_COUNT = 5
EMBED_WINDOW = 5
EMBED_MAX_ITER = 1
EMBED_STEP = 0.025
EMBED_SEED = 1001
EMBED_SHARDS = 8  # parts of the stays that are trained on side by side; the vectors depend on it

STAY_REG_GRID = [1.0, 0.1, 0.01]
STAY_FOLDS = 5
STAY_MAX_ITER = 5
STAY_SINGLE_REG = 0.1
NUM_STAY_CLASSES = 4

# Concurrent model fits: (fold, grid value) fits during tuning, and the binary fits inside
# one one-vs-rest fit.  The second stays 1: concurrency comes from the tuning threads,
# each of which starts with its own copy of the job's local properties.
TUNING_PARALLELISM = 8
OVR_PARALLELISM = 1
