-- Every non-blank date text of an order or payment, read as an ISO time where it is one.
WITH texts AS (
    SELECT DISTINCT unnest(doc ->> [
        '$.creationDate', '$.cancellationData.CancellationDate',
        '$.cancellationRequests[0].cancellationRequestDate', '$.paymentDate']) AS text
    FROM readable_bodies
), split AS (
    SELECT text, regexp_extract(
        text,
        '^(\d{4}-\d\d-\d\dT(?:[01]\d|2[0-3]):\d\d)(?::(\d\d)(?:\.(\d{1,9}))?)?'
            || '(?:(Z|([+-])(\d\d):([0-5]\d))(?:\[[^\]]+\])?)?$',
        ['minute', 'second', 'fraction', 'zone', 'sign', 'hours', 'minutes']) AS part
    FROM texts
    WHERE regexp_matches(text, '[^\x00-\x20]')
), clocks AS (
    SELECT text,
           TRY_CAST(concat(part.minute, ':', lpad(part.second, 2, '0'), '.',
                           rpad(part.fraction, 3, '0')) AS TIMESTAMP) AS clock,
           if(part.zone = 'Z', 0, if(part.sign = '-', -1, 1)
               * (TRY_CAST(part.hours AS INT) * 60 + TRY_CAST(part.minutes AS INT))) AS ahead
    FROM split
)
SELECT text,
       if(abs(ahead) <= 18 * 60, clock - to_minutes(ahead), NULL) AS utc,
       timezone('America/Lima', timezone('UTC', utc)) AS lima,
       coalesce(strftime(lima, '%Y-%m-%d %H:%M:%S.%g'), text) AS lima_text,
       if(abs(ahead) > 18 * 60, text, coalesce(strftime(clock, '%Y-%m-%d %H:%M:%S.%g'), text))
           AS clock_text
FROM clocks
