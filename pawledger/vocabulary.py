"""Labels used in the shelter's source records, and their groupings for reporting."""

from __future__ import annotations

from dataclasses import dataclass

from pawledger.functions.dates import Cutoff

# Species.
CAT = "Cat"
DOG = "Dog"
RABBIT = "Rabbit"
SPECIAL_SPECIES = "Special Species"
CATS_AND_DOGS = (CAT, DOG)
SPECIES_BUCKETS = (CAT, DOG, SPECIAL_SPECIES)

# Age groups. Ages are in weeks, and band bounds are inclusive.
ADULT = "Adult"
MIN_ADULT_AGE_WEEKS = 20
JUVENILE_LABELS = {CAT: "Kitten", DOG: "Puppy"}
KITTEN_AGE_BANDS = {
    "0-2 wks": (0, 2),
    "3-6 wks": (3, 6),
    "7-12 wks": (7, 12),
    "13-20 wks": (13, 20),
}
MAX_KITTEN_AGE_WEEKS = 20

# Intake types that bring an animal into the shelter's care.
SHELTER_INTAKES = ("TransferIn", "Stray", "[Return]", "OwnerSurrender")
RETURN_INTAKES = ("[Return]", "OwnerSurrender")

# Visit outcome types. Fatal outcomes are mapped to their report labels.
LIVE_OUTCOMES = ("Adoption", "ReturnToOwner", "TransferOut")
ALIVE = "Alive"
DIED = "Died"
EUTHANISED = "Euthanised"
EUTHANASIA_OUTCOME = "PreEuthanasia"
FATAL_OUTCOMES = {"Died": DIED, EUTHANASIA_OUTCOME: EUTHANISED}
NO_OUTCOME = "No Outcome Yet"

# Record types in the outcome tables.
ADOPTION_RECORD = "Adoption"
EUTHANASIA_RECORD = "Euthanasia"

# Statuses and stages of care.
ACTIVE = "A"
INACTIVE = "I"
COMPLETED = "Completed"
RELEASED = "Released"
EVALUATE = "Evaluate"
POST_OP = "Post -Op"

# Stages that determine whether an animal is in the inventory; all others are ignored.
INVENTORY_STAGES = (
    RELEASED,
    "Pre-Euthanasia",
    "Foster Program",
    EVALUATE,
    "Stray Holding - Feline",
    "Stray Holding - Canine",
    "Pre-Intake",
    "Surgery Needed",
    "Pending Behavior Assessment",
    "Bite Quarantine",
    "Medical Observation",
    "Foster Needed",
    "Medical Treatment",
    "Behavior Observation",
)

# Locations that are not shelter rooms.
FOSTERS = "Fosters"
OFF_SITE = "Off Site Clinic"
NON_ROOM_LOCATIONS = (FOSTERS, OFF_SITE)


@dataclass(frozen=True)
class Disease:
    """An infectious disease under surveillance.

    Attributes:
        name: Name used in reports and folder paths.
        conditions: Diagnoses that count as a case.
        incubation_days: Minimum days from intake to diagnosis for a case to count as shelter-acquired.
        not_screened: Conditions that count as a case but do not mark an animal as infected on arrival.
        intake_cutoff: Month-end cutoff for at-risk intakes.
    """

    name: str
    conditions: tuple[str, ...]
    incubation_days: int
    not_screened: tuple[str, ...] = ()
    intake_cutoff: Cutoff = Cutoff.BEFORE_LAST_DAY

    @property
    def screened_conditions(self) -> tuple[str, ...]:
        """Diagnoses that mark an animal as infected on arrival."""
        return tuple(
            condition
            for condition in self.conditions
            if condition not in self.not_screened
        )


# Diagnoses and incubation periods of the four reported diseases.
PARVOVIRUS = (
    "Parvovirus, canine",
    "Parvovirus, feline, suspected",
    "Parvovirus, feline, confirmed",
)
PANLEUKOPENIA = ("Panleukopenia, feline, suspected", "Panleukopenia, feline, confirmed")
URI = Disease("uri", ("Kennel cough", "URI, feline"), incubation_days=4)
RINGWORM = Disease("ringworm", ("Ringworm, confirmed",), incubation_days=8)
PARVO = Disease(
    "parvo", PARVOVIRUS + PANLEUKOPENIA, incubation_days=4, not_screened=PANLEUKOPENIA
)
DIARRHEA = Disease(
    "diarrhea",
    (
        "Diarrhea",
        "Diarrhea, acute, nonspecific",
        "Diarrhea and vomiting, acute, nonspecific",
    ),
    incubation_days=2,
    intake_cutoff=Cutoff.LAST_MIDNIGHT,
)
DISEASES = (URI, RINGWORM, PARVO, DIARRHEA)
ACQUIRED_WITHIN_DAYS = 365

# Surgery categories.
SPAY = "Spay"
NEUTER = "Neuter"
DENTAL = "Dental"
OTHER = "Other"
MULTIPLE = "Multiple"

# Surgeries included in reports. Jobs read the code table, which an extract populates from this list.
SURGERIES = (
    "Amputation",
    "Amputation, Digit",
    "Amputation, Hind Leg",
    "Amputation, Tail",
    "Biopsy",
    "Cherry eye repair",
    "Cruciate Ligament Repair",
    "Cystotomy",
    "Dental COHAT (Lv 1-3)",
    "Dental COHAT (Lv 4-5)",
    "Dental Dehiscence Repair",
    "Dental Extraction",
    "Dental Extraction, Difficult",
    "Ectropion correction",
    "Entropion Correction",
    "Enucleation",
    "Esophagostomy tube placement",
    "Exploratory Laparotomy",
    "Femoral head ostectomy",
    "Fracture repair",
    "Hernia repair",
    "Incision repair",
    "Laceration (minor)",
    "Mass Removal",
    "Orchidectomy",
    "Orchidectomy Inguinal",
    "Orchidectomy Intra-Ab Crytorch",
    "Orchidectomy, cryptorchid",
    "Ovariohysterectomy",
    "Patella Luxation Surgery",
    "Rectal Prolapse Repair",
    "Total ear canal ablation",
    "Total hip replacement",
    "TPLO",
    "Urethrostomy, Perineal",
)

# Treatment names that individual reports filter on.
OVARIOHYSTERECTOMY = "Ovariohysterectomy"
ORCHIDECTOMY = "Orchidectomy"
ABDOMINAL_ORCHIDECTOMY = "Orchidectomy Intra-Ab Crytorch"
COHAT = "COHAT"
DENTAL_SURGERIES = (
    COHAT,
    "Dental COHAT (Lv 1-3)",
    "Dental COHAT (Lv 4-5)",
    "Dental Extraction",
    "Dental Extraction, Difficult",
)

# Surgeries whose wait time is tracked, and the target wait in days.
WAIT_SURGERIES = {
    SPAY: (OVARIOHYSTERECTOMY,),
    NEUTER: (ORCHIDECTOMY, "Orchidectomy, cryptorchid"),
    DENTAL: (*DENTAL_SURGERIES, "Dental Dehiscence Repair"),
}
WAIT_GOAL_DAYS = {SPAY: 8, NEUTER: 7, DENTAL: 14}

# Diagnoses that count as complications in the surgery and dental reports.
SURGICAL_COMPLICATIONS = (
    "Incision complications",
    "Surgical complication",
    "Anesthetic complication",
    "Anesthetic arrest",
)
DENTAL_COMPLICATIONS = (
    "Dehiscence, dental",
    "Ranula",
    "Incision complications",
    "Surgical complication",
)
ALL_COMPLICATIONS = tuple(dict.fromkeys(SURGICAL_COMPLICATIONS + DENTAL_COMPLICATIONS))
COMP = "Comp"
NO_COMP = "NoComp"

# Sites grouped by the population they serve.
SITE_GROUPS = {
    "Shelter": ("Main Shelter", "Adoption Centre"),
    "Public": ("Public Clinic", "Spay Neuter Clinic", "Rescue Clinic"),
}
