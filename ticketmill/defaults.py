"""Default settings, used unless a deployment overrides them."""

import json

from ticketmill.vocabulary import (
    CATEGORIES,
    FEW_SHOT,
    PRIORITIES,
    SENTIMENTS,
    ZERO_SHOT,
)

# (provider, API base URL, default model, API key environment variable)
PROVIDERS = [
    (
        "groq",
        "https://api.groq.com/openai/v1",
        "llama-3.3-70b-versatile",
        "GROQ_API_KEY",
    ),
    ("openai", "https://api.openai.com/v1", "gpt-4o-mini", "OPENAI_API_KEY"),
]

# (profile, USD per 1,000 prompt tokens, USD per 1,000 completion tokens)
COST_PROFILES = [
    ("groq", 0.0, 0.0),
    ("openai_gpt_4o_mini", 0.00015, 0.00060),
]

_INSTRUCTIONS = f"""\
You staff the intake desk of a support team. Label the customer's message and write a short opening reply.

File the message under the outcome that the customer is after: something made to work again, money paid
back, a service ended, a charge explained, or a fact about the product. Greetings and stock complaints
tell you nothing about that outcome. If you have to guess, let the confidence show it.

Reply with a single JSON object that has these members:
  category        one of {", ".join(CATEGORIES)}
  priority        one of {", ".join(PRIORITIES)}
  sentiment       one of {", ".join(SENTIMENTS)}
  confidence      a number from 0 to 1
  draft_response  one or two sentences addressed to the customer

"""

_ANSWER_FIELDS = ("category", "priority", "sentiment", "confidence", "draft_response")

# One synthetic message per category, mapped to its expected answer.
_FEW_SHOT_EXAMPLES = {
    "Since the update our card reader shows a blank screen and the shop can't take payments.": (
        "Technical issue",
        "Critical",
        "Frustrated",
        0.95,
        "An engineer is picking this up right now.",
    ),
    "The second blender arrived dented too. Keep it and pay me back.": (
        "Refund request",
        "High",
        "Angry",
        0.96,
        "We are sorry, and are starting the repayment today.",
    ),
    "We move abroad in June, so May should be our last month with you.": (
        "Cancellation request",
        "Medium",
        "Calm",
        0.9,
        "We will close the account at the end of May.",
    ),
    "There are two lines called 'seat adjustment' on my statement. What are they?": (
        "Billing inquiry",
        "Low",
        "Confused",
        0.92,
        "We will send you a breakdown of both lines.",
    ),
    "Great tent! Would the larger porch fit my model?": (
        "Product inquiry",
        "Low",
        "Positive",
        0.94,
        "Glad you like it. We will check the fit for you.",
    ),
}

_FEW_SHOT_TEXT = "".join(
    f"Customer: {message}\nAnswer: {json.dumps(dict(zip(_ANSWER_FIELDS, answer)))}\n\n"
    for message, answer in _FEW_SHOT_EXAMPLES.items()
)
_QUESTION_TEMPLATE = "Customer: {{ticket_text}}\nAnswer:"

PROMPT_TEMPLATES = [
    (ZERO_SHOT, _INSTRUCTIONS + _QUESTION_TEMPLATE),
    (FEW_SHOT, _INSTRUCTIONS + _FEW_SHOT_TEXT + _QUESTION_TEMPLATE),
]
