"""The published risk score, health categories and alert thresholds.

Dashboards filter on these labels and descriptions, so they must stay exactly as published,
including typos, stray quotes and trailing whitespace.
"""

from collections.abc import Iterable

from pyspark.sql import Column

from hazelake.functions.bands import Bands
from hazelake.functions.numeric import ScoreTerm, round_half_up, weighted_score

# Risk score inputs: measure, full-scale value and weight.
RISK_TERMS = (
    ScoreTerm("aqi", 500, 0.35),
    ScoreTerm("pm25", 300, 0.25),
    ScoreTerm("pm10", 500, 0.15),
    ScoreTerm("co", 2000, 0.15),
    ScoreTerm("no2", 400, 0.10),
)

# A reading triggers an alert when its AQI or risk score exceeds the corresponding threshold.
ALERT_AQI = 300
ALERT_RISK_SCORE = 60

# Risk score categories.
RISK_LEVEL = Bands(
    steps=((20, "Low"), (40, "Moderate"), (60, "High"), (80, "Very High")),
    above="Critical",
    missing="Critical",
)

# AQI categories: health danger level, public recommendation and map colour.
DANGER_LEVEL = Bands(
    steps=(
        (100, "Moderate"),
        (150, "Unhealthy for Sensitive "),
        (200, "Unhealthy"),
        (300, "Very Unhealthy"),
    ),
    above="Hazardous",
    missing="Safe",
    inclusive=True,
)
RECOMMENDATION = Bands(
    steps=((50, "Safe"), (100, "Moderate"), (200, "Avoid prolonged outdoor exposure")),
    above="Stay indore",
    missing="Stay indore",
)
GEO_RISK_ZONE = Bands(
    steps=((50, "Safe"), (100, "Yellow"), (200, "Orange")), above="Red", missing="Red"
)

# For tables that distinguish missing readings from dangerous ones.
UNKNOWN = "Unknown"
ZONE_OR_UNKNOWN = GEO_RISK_ZONE.with_missing(UNKNOWN)

# Health effects of each danger level.
DISEASES = Bands(
    steps=(
        (
            100,
            "'Mild cough','Throat irritation',Reduced excercise capacity',"
            "'Mild Mild cardiovascular stress in sensitive groups','Eye redness',"
            "'Mild skin dryness",
        ),
        (
            150,
            "'Asthma attacks','Bronchitis','Allergic rhinitis','Sinusitis','Bronchoconstriction',"
            "'Arrhythmia','Increased BP','Angina in heart patients',"
            "'Increased susceptibility to respitatory infections','Viral pneumonia',"
            "'Conjunctivitis','Eczema worsening','Contact dermatitis'",
        ),
        (
            200,
            "'Pulmonary edema','COPD exacerbation','Chronic bronchitis',"
            "'Reduced lung function (permanent risk)','Myocardial stress',"
            "'Atherosclerosis progression','Blood clot risk','Ischemic heart disease',"
            "'Cognitive decline (long-term)','Headache','Dizziness','Dementia risk',"
            "'Reduced fertility','Preterm birth risk','Low birth weight','Diabetes risk increase',"
            "'Inflammation markers elevated'",
        ),
        (
            300,
            "'Respiratory failure','Pulmonary hemorrhage','Severe chemical pneumonitis',"
            "'Pulmonary fibrosis (long-term)','Heart failure','Stroke','Cardiac arrest',"
            "'Severe arrhythmia','Severe arrhythmia','Confusion','Memory loss','Brain damage',"
            "'Fetal brain development harm','Miscarriage risk','Birth defects',"
            "'Lung cancer (with prolonged exposure)','Bladder cancer links (NO2)'",
        ),
    ),
    above=(
        "'Respiratory arrest','Irreversible alveolar destruction','Suffocation',"
        "'Multi-organ ischemia','Fatal cardiac events','Disseminated intravascular coagulation',"
        "'Coma','Permanent neurological damage','Seizures','Multi-organ failure',"
        "'Sepsis-like systemic inflammation','Death'"
    ),
    missing="No diseases",
    inclusive=True,
)


def risk_score(terms: Iterable[ScoreTerm] = RISK_TERMS) -> Column:
    """Compute a reading's composite risk score to two decimal places; null if any input is null."""
    return round_half_up(weighted_score(terms), 2)
