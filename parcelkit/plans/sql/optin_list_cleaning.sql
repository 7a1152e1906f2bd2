-- Opt-in rows whose normalised e-mail is NOT IN the normalised opt-out list (SQL NULL semantics).
SELECT *
FROM optin
WHERE upper(trim(email, ' ')) NOT IN (SELECT upper(trim(email_optout, ' ')) FROM optout)
