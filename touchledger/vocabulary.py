"""Domain constants for event names, marketing channels and currency."""

from collections.abc import Mapping

# Tracked events, in purchase funnel order.
FUNNEL_STEPS = (
    "session_start",
    "page_view",
    "view_item",
    "add_to_cart",
    "begin_checkout",
    "add_shipping_info",
    "add_payment_info",
    "purchase",
)

# Acquisition channels. Direct traffic is never billed, so vendors only report on the others.
CHANNELS = ("Direct", "Organic Search", "Paid Search", "Referral", "Social", "Email")
DIRECT = "Direct"
SPEND_CHANNELS = tuple(channel for channel in CHANNELS if channel != DIRECT)

# Paid traffic channels, and all channels that incur a cost. Email is not paid traffic,
# but it has sending costs.
PAID_CHANNELS = ("Paid Search", "Social")
COSTED_CHANNELS = ("Paid Search", "Social", "Email")

# Allowed values in a channel type mapping, which is keyed by exact channel name.
CHANNEL_TYPES = ("Paid", "Unpaid")
ChannelTypes = Mapping[str, str]
DEFAULT_CHANNEL_TYPES = {
    name: "Paid" if name in PAID_CHANNELS else "Unpaid" for name in CHANNELS
}

CURRENCY = "USD"
