-- Sponsor directory.
SELECT id_sponsor, sponsor_name, contact FROM sponsor
