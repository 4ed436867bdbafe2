-- The eleven date forms, under the usual month list and under the full one.
SELECT months, pattern_no,
       replace(replace(form, 'MONTH', '(?:' || names || ')'), 'DAY', '(?:[12][0-9]|3[01]|[1-9])') AS pattern
FROM (VALUES (1, '[1-9][0-9]* (?:BC|BCE) '),
             (2, '[1-9][0-9]* (?:AD|CE) '),
             (3, ' AD [1-9][0-9]{0,2}'),
             (4, 'DAY MONTH [1-9][0-9]*'),
             (5, 'MONTH DAY, [1-9][0-9]*'),
             (6, 'MONTH [1-9][0-9]*'),
             (7, '[iI]n [1-9][0-9]{0,3}'),
             (8, ' [fF]rom [1-9][0-9]{0,3} to '),
             (9, ' throughout [1-9][0-9]{0,3}'),
             (10, 'circa [1-9][0-9]{0,3}'),
             (11, '[sS]ince [1-9][0-9]{0,3}')) AS forms(pattern_no, form),
     (SELECT months, 'January|February|March|May|June|July|August|September|November|December|'
                     || 'Jan|Feb|Mar|Apr|Jun|Jul|Aug|Sep|Nov|Dec' || more AS names
      FROM (VALUES ('usual', ''), ('all', '|April|October|Oct')) AS lists(months, more))
