"""Column expressions that classify animals and surgeries into reporting categories."""

from __future__ import annotations

from pyspark.sql import Column
from pyspark.sql import functions as F

from pawledger import vocabulary as vocab
from pawledger.functions.columns import ColumnOrName, as_column, first_match, translate
from pawledger.functions.dates import weeks_between

UNKNOWN_SEX = "U"
SEX_BY_SURGERY_TYPE = {vocab.OVARIOHYSTERECTOMY: "F", vocab.ORCHIDECTOMY: "M"}


def age_group(species: ColumnOrName, birth: ColumnOrName, on: ColumnOrName) -> Column:
    """Classify a cat or dog as Adult, Kitten or Puppy as of the given date."""
    is_adult = weeks_between(birth, on) >= vocab.MIN_ADULT_AGE_WEEKS
    return F.when(is_adult, vocab.ADULT).otherwise(
        translate(species, vocab.JUVENILE_LABELS)
    )


def kitten_band(weeks: ColumnOrName) -> Column:
    """Return a kitten's age band, or null if the age is negative or above the last band."""
    weeks = as_column(weeks)
    return first_match(
        (weeks.between(*bounds), band)
        for band, bounds in vocab.KITTEN_AGE_BANDS.items()
    )


def species_bucket(species: ColumnOrName) -> Column:
    """Keep Cat and Dog, and map all other non-null species to a single bucket."""
    species = as_column(species)
    is_cat_or_dog = species.isin(*vocab.CATS_AND_DOGS)
    return F.when(is_cat_or_dog, species).when(~is_cat_or_dog, vocab.SPECIAL_SPECIES)


def species_group(bucket: ColumnOrName) -> Column:
    """Map a species bucket to one of the two groups used to report complication rates."""
    return F.when(as_column(bucket) == vocab.SPECIAL_SPECIES, "special").otherwise(
        "cat_dog"
    )


def impute_sex(sex: ColumnOrName, surgery_type: ColumnOrName) -> Column:
    """Return the recorded sex, inferring it from a spay or neuter if it is recorded as unknown."""
    sex = as_column(sex)
    return F.when(
        sex == UNKNOWN_SEX, translate(surgery_type, SEX_BY_SURGERY_TYPE, sex)
    ).otherwise(sex)


def surgery_category(surgery_type: ColumnOrName) -> Column:
    """Classify a surgery type as Spay, Neuter, Dental or Other."""
    surgery_type = as_column(surgery_type)
    return (
        F.when(surgery_type == vocab.OVARIOHYSTERECTOMY, vocab.SPAY)
        .when(surgery_type.startswith(vocab.ORCHIDECTOMY), vocab.NEUTER)
        .when(surgery_type.startswith(vocab.DENTAL), vocab.DENTAL)
        .otherwise(vocab.OTHER)
    )
