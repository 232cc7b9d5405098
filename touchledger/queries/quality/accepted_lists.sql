-- The values that columns may hold.
SELECT
    [
        'session_start', 'page_view', 'view_item', 'add_to_cart', 'begin_checkout',
        'add_shipping_info', 'add_payment_info', 'purchase'
    ] AS event_names,
    ['Direct', 'Organic Search', 'Paid Search', 'Referral', 'Social', 'Email'] AS channels,
    channels[2:] AS spend_channels,
    ['Paid', 'Unpaid'] AS channel_types,
    ['first_touch', 'last_touch', 'linear', 'position_based'] AS model_names
