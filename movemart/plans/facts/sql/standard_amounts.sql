-- Exact revenue by the standard rule, line by line.
WITH done AS (SELECT * FROM $matched_lines WHERE completed AND live)
SELECT confirmation_number,
       sum(unitprice * if(fixed, 1, (
           SELECT max(covered.billable_duration) FROM done AS covered
           WHERE covered.quoted AND covered.confirmation_number = priced.confirmation_number
       ))) AS amount
FROM done AS priced
WHERE sellable AND NOT quoted
GROUP BY confirmation_number
