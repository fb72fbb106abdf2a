"""Table specifications: label, features, drops, fills and code tables.

A :class:`TableSpec` holds everything that is particular to one labelled
table.  ``PASSENGERS`` is the preset for the passenger-survival workload.
"""

from __future__ import annotations

from dataclasses import dataclass, field


@dataclass(frozen=True)
class TableSpec:
    label: str
    id_col: str
    features: tuple[str, ...]
    drop_columns: tuple[str, ...]
    median_fill: tuple[str, ...]
    mode_fill: tuple[str, ...]
    strict_codes: dict[str, dict[str, int]] = field(default_factory=dict)
    lenient_codes: dict[str, dict[str, int]] = field(default_factory=dict)
    lenient_default: int = 0
    rename: dict[str, str] = field(default_factory=dict)
    fill_if_absent: tuple[str, ...] = ()

    def feature_position(self, name: str) -> int:
        return self.features.index(name) + 1


# Model features, in the order the learners see them.
PASSENGER_FEATURES = (
    "Pclass", "Sex", "Age", "SibSp", "Parch", "Fare", "Embarked",
    "Title", "FamilySize", "IsAlone", "FarePerPerson",
)

# Identifier-like and free-text columns that never reach a learner.
PASSENGER_DROPS = (
    "Cabin", "Ticket", "Name", "Boat", "Body", "HomeDest", "home_dest", "boat", "body",
)

# Sex is encoded strictly: any other value is an error.
SEX_CODES = {"male": 0, "female": 1}

# Port of embarkation; an unknown port takes code 0.
EMBARKED_CODES = {"S": 0, "C": 1, "Q": 2}

# Raw titles that keep or change their group; every other title is "Rare".
TITLE_GROUPS = {
    "Mr": "Mr", "Miss": "Miss", "Mrs": "Mrs", "Master": "Master",
    "Mlle": "Miss", "Ms": "Miss", "Mme": "Mrs",
}
RARE_TITLE = "Rare"

# Title group codes used as the Title feature; unknown groups take 5.
TITLE_CODES = {"Mr": 1, "Miss": 2, "Mrs": 3, "Master": 4, "Rare": 5}
TITLE_DEFAULT_CODE = 5

# Lower-case source column names and their canonical spelling.
SOURCE_RENAMES = {
    "survived": "Survived", "pclass": "Pclass", "sex": "Sex", "age": "Age",
    "sibsp": "SibSp", "parch": "Parch", "fare": "Fare", "embarked": "Embarked",
}

# Columns added as all-null text when a source lacks them.
ADDED_IF_ABSENT = ("Name", "Ticket", "Cabin")

# Tokens a CSV source uses for a missing value.
MISSING_TOKENS = ("", "NA", "NaN", "nan")

PASSENGERS = TableSpec(
    label="Survived",
    id_col="PassengerId",
    features=PASSENGER_FEATURES,
    drop_columns=PASSENGER_DROPS,
    median_fill=("Age", "Fare"),
    mode_fill=("Embarked",),
    strict_codes={"Sex": SEX_CODES},
    lenient_codes={"Embarked": EMBARKED_CODES},
    lenient_default=0,
    rename=SOURCE_RENAMES,
    fill_if_absent=ADDED_IF_ABSENT,
)

# Candidate learners, in tie-breaking order, with their settings.
CANDIDATES = ("random_forest", "gradient_boosting", "logistic_regression")
RANDOM_FOREST = {"numTrees": 200, "maxDepth": 6, "featureSubsetStrategy": "sqrt"}
# Execution settings of the forest: cache node ids between levels and give each
# pass more memory, so fewer passes over the data build the 200 trees.
RANDOM_FOREST_EXECUTION = {"cacheNodeIds": True, "maxMemoryInMB": 1024}
GRADIENT_BOOSTING = {"maxIter": 200, "maxDepth": 4, "stepSize": 0.1}
LOGISTIC_C = 1.0
SEED = 42
CV_FOLDS = 5
TEST_SHARE = 0.2
