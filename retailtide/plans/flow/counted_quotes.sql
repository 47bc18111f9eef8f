-- uses: quote_flow, list_members
-- The quotes that count in group flow.
SELECT * FROM quote_flow
WHERE in_session AND ticker NOT IN (SELECT ticker FROM list_members WHERE list_name = 'excluded')
