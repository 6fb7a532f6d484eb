"""Labels, key columns and defaults shared by all jobs."""

# The labels that a prompt allows the model to choose from. Priorities are in ascending order.
CATEGORIES = (
    "Technical issue",
    "Refund request",
    "Cancellation request",
    "Billing inquiry",
    "Product inquiry",
)
PRIORITIES = ("Low", "Medium", "High", "Critical")
SENTIMENTS = ("Calm", "Confused", "Frustrated", "Angry", "Positive")

ZERO_SHOT = "zero_shot"
FEW_SHOT = "few_shot"
VARIANTS = (ZERO_SHOT, FEW_SHOT)
BOTH_VARIANTS = "both"

# Placeholder for the ticket text in a prompt template.
TEXT_PLACEHOLDER = "{{ticket_text}}"

PENDING = "pending"
PROCESSED = "processed"
STATUSES = (PENDING, PROCESSED)

# Default provider and model for legacy results written before those columns existed.
UNKNOWN = "unknown"

MODEL_KEY = ("provider", "model")
EXPERIMENT_KEY = (*MODEL_KEY, "variant")
RUN_KEY = ("ticket_id", *EXPERIMENT_KEY)
TICKET_CONTENT = ("text", "true_category", "true_priority", "source")

DEFAULT_PROVIDER = "groq"
DEFAULT_COST_PROFILE = "openai_gpt_4o_mini"
DEFAULT_SEED = 42

# Predictions with a confidence strictly below this are escalated for human review.
ESCALATION_THRESHOLD = 0.70
