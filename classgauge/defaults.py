"""Default settings shared by all jobs."""

# Accepted image extensions, and the thresholds for selecting training classes.
IMAGE_EXTENSIONS = ("jpg", "jpeg", "png", "bmp")
MIN_CLASS_IMAGES = 54
MAX_CLASSES = 12

# Per-class train/test split and fold settings, and the number of images per upload request.
TRAIN_RATIO = 0.8
SEED = 42
NUM_FOLDS = 5
BATCH_SIZE = 64

# Images sent to a service before its responses are persisted, and the time limit for that when rate limited.
WAVE_SIZE = 50_000
WAVE_SECONDS = 600
# Images a task uploads before it persists the responses.
UPLOAD_WAVE_SIZE = 1024

# Feature vector length, and the default time budget for a model search.
FEATURE_COUNT = 24
BUDGET_HOURS = 1.0

# Names of the pretrained network, the initial and retrained models, and their saved runs.
BASE_NETWORK = "base"
FIRST_MODEL = "v1"
SECOND_MODEL = "v2"
FIRST_RUN = "quick"
SECOND_RUN = "advanced"

# Length of the "most frequent confusions" and "weakest classes" lists.
REPORT_TOP_N = 10
