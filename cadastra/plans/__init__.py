"""Multi-step jobs with side effects: snapshot build, promotion, exports."""
