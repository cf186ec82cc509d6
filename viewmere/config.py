"""Business configuration: the as-of timestamp, data quality thresholds, score weights and cutoffs."""

from dataclasses import dataclass
from datetime import date, datetime

# Default reporting timestamp. No result depends on the wall clock, so reruns are deterministic.
DEFAULT_AS_OF = datetime(2026, 1, 1)

# Account validation rules.
PLAUSIBLE_AGES = (13, 100)
KNOWN_PLANS = ("basic", "standard", "premium")
SERVICE_LAUNCH = date(2020, 1, 1)

# Anomaly thresholds for monthly spend and minutes per play.
ANOMALOUS_SPEND = 200
ANOMALOUS_WATCH_MINUTES = 300

# Fraction of a title's runtime that must be watched for a play to count as complete.
COMPLETION_RATIO = 0.9
# A viewer is active if the latest play is at most this many whole days old.
ACTIVE_WITHIN_DAYS = 30
# Scores and click-through rates above these thresholds count as high in summaries.
HIGH_SCORE = 0.7
HIGH_CLICK_THROUGH_RATE = 0.3
# Scores are compared, ranked and binned at this precision so that summation order cannot change a result.
SCORE_DECIMALS = 9


@dataclass(frozen=True)
class QualityThresholds:
    """Thresholds beyond which a data quality check flags a table or column. Percentages range from 0 to 100."""

    missing_percentage: float = 10.0
    duplicate_percentage: float = 5.0
    outlier_deviations: float = 3.0
    completeness_percentage: float = 95.0
    correlation: float = 0.8
    category_levels: int = 50


@dataclass(frozen=True)
class EngagementWeights:
    """Weights of a viewer's engagement score."""

    watches: float = 0.3
    completion: float = 0.4
    duration: float = 0.3


@dataclass(frozen=True)
class ContentWeights:
    """Weights of a title's engagement score."""

    watches: float = 0.3
    completion: float = 0.4
    rating: float = 0.3


@dataclass(frozen=True)
class RetentionWeights:
    """Weights of a viewer's retention score."""

    recency: float = 0.4
    frequency: float = 0.3
    longevity: float = 0.3


THRESHOLDS = QualityThresholds()
ENGAGEMENT_WEIGHTS = EngagementWeights()
CONTENT_WEIGHTS = ContentWeights()
RETENTION_WEIGHTS = RetentionWeights()
