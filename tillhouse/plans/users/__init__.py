"""User accounts: sign-up validation, registration, storage and notifications."""
