"""Defaults for the remaining useful life (RUL) study. Operators accept each as an argument."""

# Cap on training labels. Sensors show little degradation until about this many cycles from failure.
RUL_CAP = 120

# Warning threshold: a unit is flagged once its predicted RUL is at most this many cycles.
WARNING_LEVEL = 30

# Search grids for tuning the RUL cap and the warning threshold.
CANDIDATE_CAPS = tuple(range(60, 181, 20))
CANDIDATE_LEVELS = tuple(range(10, 61, 5))

# Rolling window size, in readings, for a prediction's variability band.
BAND_WINDOW = 5

# Units are assigned to this many folds by unit number; fold 0 is the validation set.
N_FOLDS = 5

# Hyperparameters of the three nonlinear models that a study compares.
SVR_C = 10.0
SVR_EPSILON = 0.1
FOREST_TREES = 100
FOREST_DEPTH = 12
FOREST_MEMORY_MB = 256
BOOSTING_ROUNDS = 100
BOOSTING_DEPTH = 6
BOOSTING_RATE = 0.1
SEED = 42
