-- uses: quote_flow
SELECT ticker, ts, COLUMNS('^i_') FROM quote_flow
