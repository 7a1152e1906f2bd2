-- Opt-in rows with an e-mail whose key is not the key of any non-NULL opt-out.
SELECT *
FROM optin
WHERE email IS NOT NULL
  AND upper(trim(email, ' ')) NOT IN (
      SELECT upper(trim(email_optout, ' ')) FROM optout WHERE email_optout IS NOT NULL)
