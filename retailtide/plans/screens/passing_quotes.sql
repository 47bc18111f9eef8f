-- uses: quote_flow, screen_rules
-- Every quote with each screen whose live tests it passes.
SELECT screen, q.*
FROM quote_flow q JOIN screen_rules ON i_buy_pow >= min_power AND (close = day_ul) = at_limit
WHERE i_buy_per_capita > 15 AND i_sell_per_capita > 10 AND low < day_ul
